-- Patients to remind on :as_of of a visit due tomorrow, or due on tomorrow's weekday
-- one, two or three weeks ago; call_type counts the weeks since enrolment (wk4 otherwise).
SELECT p.pid, p.phone, p.langpref, split_part(p.site, '-', 1) AS site,
       CASE CAST(1 + floor(datediff(:as_of, DATE '2023-05-29') / 7) AS INT) - e.enr_week
            WHEN 1 THEN 'wk1' WHEN 2 THEN 'wk2' WHEN 3 THEN 'wk3' ELSE 'wk4' END AS call_type,
       p.phoneowner
FROM patients p LEFT JOIN enrolments e ON p.pid = e.pid
WHERE p.status = 'active'
  AND (p.status_detail = 'otp' OR (p.status_detail = 'moving' AND p.movement_detail = 'to_otp'))
  AND p.b_phoneconsent AND p.phone IS NOT NULL
  AND p.pid IN (SELECT pid FROM assignments WHERE receivecalls)
  AND p.nvdate IN (date_add(:as_of, 1), date_add(:as_of, -6), date_add(:as_of, -13), date_add(:as_of, -20))
