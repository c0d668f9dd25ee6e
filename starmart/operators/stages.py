"""What became of applications after the tests: interviews, offers and hires.

``events`` has one row per event of an application (event_id, fact_id, stage,
occurred_at in UTC, recruiter). Stage names count without edge white space and case;
events without a stage or a time are ignored, and repeated events change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import rate_pct, strip


def _dated(events: DataFrame) -> DataFrame:
    named = events.withColumn("stage", F.lower(strip("stage")))
    return named.where("stage is not null and occurred_at is not null")


def _times(stage: str) -> Column:
    return F.collect_set(F.when(F.col("stage") == stage, F.col("occurred_at")))


def hiring_funnel(events: DataFrame, mart: dict[str, DataFrame]) -> DataFrame:
    """Per technology, the applications interviewed, then offered, then hired, and the share that passes.

    Each step counts only at or after the one before it. Applications that the
    mart or its technologies lack are left out.
    """
    steps = _dated(events).groupBy("fact_id").agg(
        F.min(F.when(F.col("stage") == "interview", F.col("occurred_at"))).alias("interview"),
        _times("offer").alias("offers"), _times("hire").alias("hires")).where("interview is not null")
    steps = steps.withColumn("offer", F.expr("array_min(filter(offers, t -> t >= interview))"))
    hired = F.exists("hires", lambda t: t >= F.col("offer"))
    facts = mart["fact_hiring"].select("fact_id", "technology_id")
    per_id = steps.select("fact_id", F.col("offer").isNotNull().alias("offered"), hired.alias("hired")).join(
        facts, "fact_id").groupBy("technology_id").agg(
        F.count(F.lit(1)).alias("interviewed"), F.count_if("offered").alias("offered"), F.count_if("hired").alias("hired"))
    named = per_id.join(mart["dim_technology"], "technology_id").groupBy("technology").agg(
        *(F.sum(c).alias(c) for c in ("interviewed", "offered", "hired")))
    return named.select(
        "technology", "interviewed", "offered", "hired", rate_pct("offered", "interviewed").alias("offer_rate_pct"),
        F.when(F.col("offered") > 0, rate_pct("hired", "offered")).alias("hire_rate_pct"))


def time_to_hire_by_recruiter(events: DataFrame) -> DataFrame:
    """Per recruiter, the hires and the median of the days from an applicant's first interview to the hire.

    An application's hire is its earliest one (ties: lowest event_id); it counts
    if an interview came before it or at the same time.
    """
    hire = F.when(F.col("stage") == "hire", F.struct("occurred_at", "event_id", "recruiter"))
    interview = F.when(F.col("stage") == "interview", F.col("occurred_at"))
    spans = _dated(events).groupBy("fact_id").agg(F.min(hire).alias("hire"), F.min(interview).alias("start"))
    spans = spans.where("start <= hire.occurred_at").select(
        "hire.recruiter", F.datediff("hire.occurred_at", "start").alias("days"))
    return spans.groupBy("recruiter").agg(F.count(F.lit(1)).alias("hires"), F.median("days").alias("median_days"))


def recruiter_workload_by_month(events: DataFrame) -> DataFrame:
    """Interviews held and offers made per recruiter and month."""
    work = _dated(events).where(F.col("stage").isin("interview", "offer")).select(
        "event_id", "recruiter", F.date_format("occurred_at", "yyyy-MM").alias("month"), "stage").distinct()
    return work.groupBy("recruiter", "month").agg(
        F.count_if(F.col("stage") == "interview").alias("interviews"), F.count_if(F.col("stage") == "offer").alias("offers"))


# The stage that an application must have reached before another one.
NEEDED_STAGES = {"offer": "interview", "hire": "offer", "decline": "offer"}


def stage_event_anomalies(events: DataFrame) -> DataFrame:
    """Events without the stage that must come first, or with a time before all events of that stage.

    Where one of these times is missing the order is unknown, and only a missing stage counts. Events are summed up per
    application before they are compared, so that one with very many events is no single task's work.
    """
    named = events.withColumn("stage", F.lower(strip("stage")))
    reached = named.where(F.col("stage").isin(*set(NEEDED_STAGES.values()))).groupBy("fact_id", F.col("stage").alias("needed")).agg(
        F.when(F.count_if(F.col("occurred_at").isNull()) == 0, F.min("occurred_at")).alias("first"))
    needed = F.create_map(*(F.lit(x) for pair in NEEDED_STAGES.items() for x in pair))[F.col("stage")]
    later = named.withColumn("needed", needed).where("needed is not null")
    found = later.join(reached.withColumn("reached", F.lit(True)), ["fact_id", "needed"], "left")
    kind = F.when(F.col("reached").isNull(), "without").when(F.col("occurred_at") < F.col("first"), "before")
    found = found.withColumn("kind", kind).where("kind is not null").dropDuplicates(["event_id"])
    return found.select("event_id", "fact_id", "stage", "occurred_at", F.concat_ws(" ", "stage", "kind", "needed").alias("anomaly"))


HIRING_FUNNEL_SQL = """
WITH e AS (SELECT fact_id, lower(trim(stage, E' \\t\\n\\r\\u00a0')) AS stage, occurred_at FROM application_stages
           WHERE stage IS NOT NULL AND occurred_at IS NOT NULL),
i AS (SELECT fact_id, min(occurred_at) AS t FROM e WHERE stage = 'interview' GROUP BY 1),
o AS (SELECT fact_id, min(occurred_at) AS t FROM e JOIN i USING (fact_id) WHERE stage = 'offer' AND occurred_at >= i.t GROUP BY 1),
h AS (SELECT DISTINCT fact_id FROM e JOIN o USING (fact_id) WHERE stage = 'hire' AND occurred_at >= o.t),
t AS (SELECT technology, count(*) AS interviewed, count(o.fact_id) AS offered, count(h.fact_id) AS hired
      FROM i JOIN fact_hiring USING (fact_id) JOIN dim_technology USING (technology_id)
      LEFT JOIN o USING (fact_id) LEFT JOIN h USING (fact_id) GROUP BY 1)
SELECT *, CAST((20000 * offered + interviewed) // (2 * interviewed) AS DOUBLE) / 100 AS offer_rate_pct,
       CASE WHEN offered > 0 THEN CAST((20000 * hired + offered) // (2 * offered) AS DOUBLE) / 100 END AS hire_rate_pct
FROM t
"""

TIME_TO_HIRE_BY_RECRUITER_SQL = """
WITH e AS (SELECT *, lower(trim(stage, E' \\t\\n\\r\\u00a0')) AS s FROM application_stages WHERE occurred_at IS NOT NULL),
h AS (SELECT fact_id, recruiter, occurred_at FROM e WHERE s = 'hire'
      QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY occurred_at, event_id) = 1),
i AS (SELECT fact_id, min(occurred_at) AS start FROM e WHERE s = 'interview' GROUP BY 1)
SELECT recruiter, count(*) AS hires,
       median(date_diff('day', CAST(start AS DATE), CAST(occurred_at AS DATE))) AS median_days
FROM h JOIN i USING (fact_id) WHERE start <= occurred_at GROUP BY 1
"""

RECRUITER_WORKLOAD_BY_MONTH_SQL = """
WITH e AS (SELECT DISTINCT *, lower(trim(stage, E' \\t\\n\\r\\u00a0')) AS s FROM application_stages WHERE occurred_at IS NOT NULL)
SELECT recruiter, strftime(occurred_at, '%Y-%m') AS month, count(DISTINCT event_id) FILTER (s = 'interview') AS interviews,
       count(DISTINCT event_id) FILTER (s = 'offer') AS offers
FROM e WHERE s IN ('interview', 'offer') GROUP BY 1, 2
"""

STAGE_EVENT_ANOMALIES_SQL = """
WITH e AS (SELECT DISTINCT event_id, fact_id, lower(trim(stage, E' \\t\\n\\r\\u00a0')) AS stage, occurred_at
           FROM application_stages WHERE stage IS NOT NULL),
n AS (SELECT *, CASE stage WHEN 'offer' THEN 'interview' WHEN 'hire' THEN 'offer' WHEN 'decline' THEN 'offer' END AS needed FROM e),
k AS (SELECT n.*, CASE WHEN count(x.event_id) = 0 THEN 'without' WHEN bool_and(coalesce(x.occurred_at > n.occurred_at, false)) THEN 'before' END AS kind
      FROM n LEFT JOIN e x ON x.fact_id = n.fact_id AND x.stage = n.needed WHERE needed IS NOT NULL GROUP BY ALL)
SELECT event_id, fact_id, stage, occurred_at, stage || ' ' || kind || ' ' || needed AS anomaly FROM k WHERE kind IS NOT NULL
"""
