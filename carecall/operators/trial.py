"""The trial behind the calls: who was in which arm, which calls reached them, and what the calls changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig
from carecall.functions.events import is_exactly
from carecall.functions.text import normalize_phone, site_prefix
from carecall.schema import SLOTS


def trial_arms(patients: DataFrame, assignments: DataFrame) -> DataFrame:
    """The patients in the trial with their ``arm``: 'calls' if any of their assignments says so, else 'control'."""
    arms = assignments.groupBy("pid").agg(F.max("receivecalls").alias("calls")).where(F.col("calls").isNotNull())
    arm = F.when(F.col("calls"), F.lit("calls")).otherwise(F.lit("control"))
    return patients.join(arms, "pid").withColumn("arm", arm).drop("calls")


def trial_exposure(
    patients: DataFrame, assignments: DataFrame, calls: DataFrame, config: OutreachConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per trial patient, the calls dialled to them and to others on their phone, and the seconds heard.

    The others' calls are all calls to the number less the patient's own ones there, so patients who share a number are
    never paired. The placeholder and the empty number share nothing.
    """
    completed = {s: is_exactly(f"{s}_endstatus", config.completed_status) for s in SLOTS}
    heard = sum((F.coalesce(F.when(done, F.col(f"{s}_duration")), F.lit(0)) for s, done in completed.items()), F.lit(0))
    counts = ["n", "n_completed", "seconds"]
    rows = calls.where(F.col("actual_call")).groupBy("pid", "phone").agg(
        F.count("*").alias("n"), F.count_if(completed["morning"] | completed["afternoon"]).alias("n_completed"), F.sum(heard).alias("seconds")
    )
    number = normalize_phone("phone", config.dial_prefix)
    people = trial_arms(patients, assignments).select(
        "pid", "arm", "site", "status", F.when(~number.isin(*config.non_linking_phones), number).alias("number")
    )
    numbers = people.select("pid", "number")
    total = rows.groupBy("phone").agg(*[F.sum(c).alias(c) for c in counts])
    own = rows.join(numbers, "pid")
    parts = [
        own.select("pid", F.lit("own").alias("whose"), *counts),
        own.where("phone = number").select("pid", F.lit("shared").alias("whose"), *[(-F.col(c)).alias(c) for c in counts]),
        numbers.join(total, F.col("number") == F.col("phone")).select("pid", F.lit("shared").alias("whose"), *counts),
    ]
    amount = lambda whose, c: F.sum(F.when(F.col("whose") == whose, F.col(c)).otherwise(0)).cast("long")
    per_pid = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("pid").agg(
        amount("own", "n").alias("n_own"), amount("own", "n_completed").alias("n_own_completed"),
        amount("shared", "n").alias("n_shared"), amount("shared", "n_completed").alias("n_shared_completed"),
        F.sum("seconds").cast("double").alias("seconds_heard"),
    )
    return people.drop("number").join(per_pid, "pid", "left").fillna(0, per_pid.columns[1:]).select("pid", "arm", "site", "status", *per_pid.columns[1:])


def trial_dropout_effect(patients: DataFrame, assignments: DataFrame, households: DataFrame) -> DataFrame:
    """The difference in dropout between the arms, per site and over all patients, with its standard error.

    ``households`` gives each pid its ``cluster_id``; people of one household do not count as independent, so their
    deviations are added before they are squared. With a, b the dropouts and patients of a household in the calls arm,
    and c, d those in control, its total is (a - p b) / n - (c - q d) / m, where p, q are the arms' dropout shares and
    n, m their sizes. The sum of its square is taken apart into sums of products, which one pass over the households
    gives.
    """
    people = trial_arms(patients, assignments).join(households.select("pid", "cluster_id"), "pid")
    scope = F.explode(F.array(
        F.struct(F.lit("site").alias("scope"), site_prefix("site").alias("site")),
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("site")),
    ))
    called, dropped = F.col("arm") == "calls", is_exactly("status", "defaulted")
    homes = people.select("cluster_id", "arm", "status", scope.alias("s")).groupBy("s.scope", "s.site", "cluster_id").agg(
        F.count_if(called & dropped).alias("a"), F.count_if(called).alias("b"), F.count_if(~called & dropped).alias("c"), F.count_if(~called).alias("d")
    )
    products = [F.sum(F.col(x) * F.col(y)).alias(x + y) for x, y in ("aa", "ab", "bb", "cc", "cd", "dd", "ac", "ad", "bc", "bd")]
    sums = homes.groupBy("scope", "site").agg(*[F.sum(x).alias(x) for x in "abcd"], *products)
    n, m = F.nullif("b", F.lit(0)), F.nullif("d", F.lit(0))
    p, q = F.col("a") / n, F.col("c") / m
    variance = (
        (F.col("aa") - 2 * p * F.col("ab") + p * p * F.col("bb")) / n / n
        + (F.col("cc") - 2 * q * F.col("cd") + q * q * F.col("dd")) / m / m
        - 2 * (F.col("ac") - q * F.col("ad") - p * F.col("bc") + p * q * F.col("bd")) / n / m
    )
    return sums.select(
        "scope", "site", F.col("b").alias("n_calls"), F.col("d").alias("n_control"), F.col("a").alias("dropped_calls"), F.col("c").alias("dropped_control"),
        (p - q).alias("effect"), F.when(variance.isNotNull(), F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("std_error"),
    )


def consent_breaches(calls: DataFrame, patients: DataFrame, assignments: DataFrame) -> DataFrame:
    """Dialled calls to people who, on today's records, have not consented or are not assigned to receive calls."""
    consent = patients.groupBy("pid").agg(F.lit(True).alias("known"), F.coalesce(F.max("b_phoneconsent"), F.lit(False)).alias("consented"))
    assigned = assignments.where(F.col("receivecalls")).groupBy("pid").agg(F.lit(True).alias("assigned"))
    flags = ["known", "consented", "assigned"]
    rows = calls.where(F.col("actual_call")).select("uuid", "date", "pid", "phone").join(consent, "pid", "left").join(assigned, "pid", "left")
    return rows.fillna(False, flags).where("not (consented and assigned)").select("uuid", "date", "pid", "phone", *flags)


def reminder_attendance(calls: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per site and call type, visits missed after reminders that were heard and after those that were not.

    A patient who misses the visit is listed as a 'drop' two days after the reminder. Reminders whose second day has no
    ledger row at all are left out: no run took place then.
    """
    heard = is_exactly("morning_endstatus", config.completed_status) | is_exactly("afternoon_endstatus", config.completed_status)
    shown = F.date_sub("date", 2)
    drops = calls.where(F.col("call_type") == "drop").select("pid", shown.alias("date")).distinct().withColumn("missed", F.lit(True))
    # One row for each day of the ledger.
    runs = F.broadcast(calls.select(shown.alias("date")).distinct())
    reminders = calls.where(F.col("actual_call") & F.col("call_type").isin("wk1", "wk2", "wk3", "wk4")).select("pid", "date", "site", "call_type", heard.alias("heard"))
    rows = reminders.join(runs, "date", "left_semi").join(drops, ["pid", "date"], "left")
    counts = rows.groupBy("site", "call_type").agg(
        F.count_if("heard").alias("n_heard"), F.count_if(~F.col("heard")).alias("n_unheard"),
        F.count_if(F.col("heard") & F.col("missed")).alias("missed_heard"), F.count_if(~F.col("heard") & F.col("missed")).alias("missed_unheard"),
    )
    share = lambda kind: F.col(f"missed_{kind}") / F.nullif(f"n_{kind}", F.lit(0))
    return counts.withColumn("effect", share("heard") - share("unheard"))


# Result SQL (DuckDB). The trial's patients first.
_ARMS_SQL = """
arms AS (SELECT pid, CASE WHEN bool_or(receivecalls) THEN 'calls' ELSE 'control' END AS arm
         FROM assignments WHERE receivecalls IS NOT NULL GROUP BY pid)
"""

TRIAL_EXPOSURE_SQL = f"""
WITH {_ARMS_SQL},
people AS (SELECT p.*, a.arm, '+234' || ltrim(p.phone, '0') AS number FROM patients p JOIN arms a ON a.pid = p.pid),
dialled AS (
  SELECT pid, phone, coalesce(morning_endstatus = 'Completed', false) OR coalesce(afternoon_endstatus = 'Completed', false) AS done,
         coalesce(CASE WHEN morning_endstatus = 'Completed' THEN morning_duration END, 0)
         + coalesce(CASE WHEN afternoon_endstatus = 'Completed' THEN afternoon_duration END, 0) AS seconds
  FROM calls WHERE actual_call
)
SELECT p.pid, p.arm, p.site, p.status,
       count(*) FILTER (WHERE d.pid = p.pid) AS n_own, count(*) FILTER (WHERE d.pid = p.pid AND d.done) AS n_own_completed,
       count(*) FILTER (WHERE d.pid <> p.pid) AS n_shared, count(*) FILTER (WHERE d.pid <> p.pid AND d.done) AS n_shared_completed,
       CAST(coalesce(sum(d.seconds), 0) AS DOUBLE) AS seconds_heard
FROM people p LEFT JOIN dialled d ON d.pid = p.pid OR (d.phone = p.number AND p.number NOT IN ('+2348000000000', '+234'))
GROUP BY p.pid, p.arm, p.site, p.status
"""

CONSENT_BREACHES_SQL = """
SELECT * FROM (
  SELECT c.uuid, c.date, c.pid, c.phone, c.pid IN (SELECT pid FROM patients) AS known,
         c.pid IN (SELECT pid FROM patients WHERE b_phoneconsent) AS consented,
         c.pid IN (SELECT pid FROM assignments WHERE receivecalls AND pid IS NOT NULL) AS assigned
  FROM calls c WHERE c.actual_call
) WHERE NOT (consented AND assigned)
"""

REMINDER_ATTENDANCE_SQL = """
WITH r AS (
  SELECT site, call_type, coalesce(morning_endstatus = 'Completed', false) OR coalesce(afternoon_endstatus = 'Completed', false) AS heard,
         EXISTS (SELECT 1 FROM calls d WHERE d.pid = c.pid AND d.call_type = 'drop' AND d.date = c.date + 2) AS missed
  FROM calls c WHERE actual_call AND call_type IN ('wk1', 'wk2', 'wk3', 'wk4') AND date + 2 IN (SELECT date FROM calls)
),
n AS (
  SELECT site, call_type, count(*) FILTER (WHERE heard) AS n_heard, count(*) FILTER (WHERE NOT heard) AS n_unheard,
         count(*) FILTER (WHERE heard AND missed) AS missed_heard, count(*) FILTER (WHERE NOT heard AND missed) AS missed_unheard
  FROM r GROUP BY site, call_type
)
SELECT *, missed_heard / nullif(n_heard, 0) - missed_unheard / nullif(n_unheard, 0) AS effect FROM n
"""
