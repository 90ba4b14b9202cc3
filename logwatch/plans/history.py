"""What landed events tell about machines and processes over time.

* ``silent_machine_periods``: when an agent fell silent, and whether it still is.
* ``machine_attribute_history``: which system, addresses and agent version a machine had, from when to when.
* ``process_lineage``: every started process with its first known ancestor.
* ``program_pair_prevalence``: which program starts which, and on how many machines.

Late and repeated events change nothing: all follow the times in the rows, not their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwatch.operators.asof import latest_before, next_row
from logwatch.operators.ordered import CHUNK_SECONDS, place, time_chunk
from logwatch.schemas import MACHINE_ATTRIBUTES
from logwatch.session import materialize, new_work_dir
from logwatch.sources.files import read_table

SILENCE_SECONDS = 7_200


# ------------------------------------------------------------ silence

def silent_periods(events: DataFrame, limit_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Mid, silent_from, silent_until: gaps of more than the limit between two arrivals of a machine.

    ``silent_until`` is null while the machine is silent at the table's last arrival.  Rows that arrive within
    one stretch of the limit's length have no such gap, so only the ends of stretches are compared.
    """
    heard = F.col("process_timestamp")
    stretches = (events.where(heard.isNotNull()).groupBy("Mid", time_chunk("process_timestamp", limit_seconds).alias("stretch"))
                 .agg(F.min(heard).alias("start"), F.max(heard).alias("silent_from")))
    until = F.lead("start").over(Window.partitionBy("Mid").orderBy("stretch"))
    newest = events.select(F.max(heard)).scalar()
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(limit_seconds)))
    return (stretches.select("Mid", "silent_from", until.alias("silent_until"))
            .where(F.coalesce("silent_until", newest) > F.col("silent_from") + limit))


def silent_machine_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return silent_periods(read_table(spark, data_dir, "agent_events"))


# ------------------------------------------------------------ attributes

def attribute_periods(events: DataFrame, attributes: tuple[str, ...] = MACHINE_ATTRIBUTES,
                      chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Mid, valid_from, valid_to and the attributes, one row for each time a machine's attributes stayed as they were.

    An attribute keeps its latest non-null value.  Of several values at one time the one of the greatest
    EventId counts, then the greatest.
    """
    latest = [F.max(F.when(F.col(a).isNotNull(), F.struct("EventId", F.col(a).alias("value")))).getField("value").alias(a)
              for a in attributes]
    at_time = (events.groupBy("Mid", "event_time").agg(*latest)
               .withColumn("__at", place(["Mid"], time_chunk("event_time", chunk_seconds))))
    so_far = Window.partitionBy("__at").orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    inside = at_time.withColumns({a: F.last(a, ignorenulls=True).over(so_far) for a in attributes})
    chunks = at_time.groupBy("__at").agg(*[F.max_by(a, F.when(F.col(a).isNotNull(), F.col("event_time"))).alias(a) for a in attributes])
    earlier = Window.partitionBy("__at.Mid").orderBy("__at.__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("__at", F.struct(*[F.last(a, ignorenulls=True).over(earlier).alias(a) for a in attributes]).alias("__carried"),
                            (F.count(F.lit(1)).over(earlier) == 0).alias("__first"))
    known = F.struct(*[F.coalesce(a, f"__carried.{a}").alias(a) for a in attributes])
    before = F.lag("__known").over(Window.partitionBy("__at").orderBy("event_time"))
    states = (inside.join(carried, "__at").withColumn("__known", known).withColumn("__before", before)
              .where(F.when(F.col("__before").isNotNull(), ~F.col("__before").eqNullSafe(F.col("__known")))
                     .otherwise(F.col("__first") | ~F.col("__carried").eqNullSafe(F.col("__known"))))
              .select("Mid", F.col("event_time").alias("valid_from"), "__known"))
    periods = next_row(states, ["Mid"], "valid_from", F.col("valid_from"), "valid_to", chunk_seconds)
    return periods.select("Mid", "valid_from", "valid_to", "__known.*")


def machine_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_periods(read_table(spark, data_dir, "agent_events"))


# ------------------------------------------------------------ process lineage

def started_processes(events: DataFrame) -> DataFrame:
    """Mid, SubPid, event_time, OptPid, SubFilePath: one row per started process."""
    starts = events.where((F.col("Tag") == "proc_exec") & F.col("SubPid").isNotNull())
    return (starts.groupBy("Mid", "SubPid", "event_time").agg(F.max(F.struct("EventId", "OptPid", "SubFilePath")).alias("row"))
            .select("Mid", "SubPid", "event_time", "row.OptPid", "row.SubFilePath"))


def _node(pid: str, time: str, path: str) -> Column:
    return F.struct(F.col(pid).alias("pid"), F.col(time).alias("time"), F.col(path).alias("path"))


def with_parents(starts: DataFrame) -> DataFrame:
    """Mid, SubPid, event_time, SubFilePath and ``parent`` (pid, time, path), null where none is known.

    A process's parent is the latest earlier start of its ``OptPid`` on the machine.
    """
    asked = starts.withColumn("__pid", F.col("OptPid"))
    known = starts.select("Mid", F.col("SubPid").alias("__pid"), F.col("event_time").alias("__started"), "SubPid", "SubFilePath")
    linked = latest_before(asked.where(F.col("OptPid").isNotNull()), known, ["Mid", "__pid"], "event_time", F.col("__started"),
                           _node("SubPid", "__started", "SubFilePath"), "parent", "__started", inclusive=False)
    mine = ["Mid", "SubPid", "event_time", "SubFilePath"]
    orphans = asked.where(F.col("OptPid").isNull()).select(*mine, F.lit(None).cast(linked.schema["parent"].dataType).alias("parent"))
    return linked.select(*mine, "parent").unionByName(orphans)


def trace_lineage(starts: DataFrame, work_dir: str) -> DataFrame:
    """Adds depth, root_pid, root_time and root_path to started processes.

    Each round replaces every known ancestor, the parent at first, by that one's ancestor, so chains of any
    length end after the logarithm of their length in rounds.
    """
    mine = ["Mid", "SubPid", "event_time", "SubFilePath"]
    root = F.col("ancestor").isNull()
    traced = with_parents(materialize(starts, f"{work_dir}/starts")).withColumnRenamed("parent", "ancestor")
    traced = materialize(traced.select(*mine, "ancestor", F.when(root, 0).otherwise(1).alias("depth"), root.alias("done")),
                         f"{work_dir}/round=0")
    number = 0
    while not traced.where("NOT done").isEmpty():
        number += 1
        up = traced.select(F.struct("Mid", F.col("SubPid").alias("pid"), F.col("event_time").alias("time")).alias("__node"),
                           F.col("ancestor").alias("__up"), F.col("depth").alias("__more"))
        at = F.struct("Mid", "ancestor.pid", "ancestor.time")
        # Rows whose ancestor is a root are done; they still serve the rows below them.
        step = (traced.where("NOT done").join(up, at == F.col("__node"))
                .select(*mine, F.coalesce("__up", "ancestor").alias("ancestor"), (F.col("depth") + F.col("__more")).alias("depth"),
                        F.col("__up").isNull().alias("done")))
        traced = materialize(step.unionByName(traced.where("done")), f"{work_dir}/round={number}")
    top = F.coalesce("ancestor", _node("SubPid", "event_time", "SubFilePath"))
    return traced.select(*mine, F.col("depth").cast("int").alias("depth"), top["pid"].alias("root_pid"),
                         top["time"].alias("root_time"), top["path"].alias("root_path"))


def process_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace_lineage(started_processes(read_table(spark, data_dir, "agent_events")), new_work_dir(spark, "process_lineage"))


# ------------------------------------------------------------ programs and what they start

def program_pairs(parents: DataFrame) -> DataFrame:
    """parent_path, child_path, starts, machines, first_seen, child_machines of started processes with their parents.

    ``child_machines`` counts the machines on which anything started the child.  Counts are summed up per machine
    first, so a program that runs everywhere is spread over its machines.
    """
    path = F.col("parent.path").alias("parent_path")
    own = (parents.groupBy(path, F.col("SubFilePath").alias("child_path"), "Mid")
           .agg(F.count(F.lit(1)).alias("starts"), F.min("event_time").alias("first_seen")))
    pairs = own.groupBy("parent_path", "child_path").agg(
        F.sum("starts").alias("starts"), F.count(F.lit(1)).alias("machines"), F.min("first_seen").alias("first_seen"))
    children = (own.select(F.col("child_path").alias("__child"), "Mid").distinct()
                .groupBy("__child").agg(F.count(F.lit(1)).alias("child_machines")))
    return pairs.join(children, F.col("child_path").eqNullSafe(F.col("__child"))).drop("__child")


def program_pair_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which program starts which, on how many machines?

    A common program that one machine alone starts from an unusual parent is a lead for an analyst.  A null
    ``parent_path`` stands for parents that are unknown or have no path.
    """
    starts = started_processes(read_table(spark, data_dir, "agent_events"))
    return program_pairs(with_parents(materialize(starts, f"{new_work_dir(spark, 'program_pair_prevalence')}/starts")))


SILENT_MACHINE_PERIODS_SQL = """
WITH heard AS (SELECT DISTINCT Mid, process_timestamp AS t FROM agent_events WHERE process_timestamp IS NOT NULL),
gaps AS (SELECT Mid, t, lead(t) OVER (PARTITION BY Mid ORDER BY t) AS later FROM heard)
SELECT Mid, t AS silent_from, later AS silent_until FROM gaps
WHERE coalesce(later, (SELECT max(t) FROM heard)) > t + INTERVAL 2 HOUR
"""

_LATEST = ", ".join(f"arg_max({a}, (EventId IS NOT NULL, EventId, {a})) FILTER (WHERE {a} IS NOT NULL) AS {a}" for a in MACHINE_ATTRIBUTES)
_FILLED = ", ".join(f"last_value({a} IGNORE NULLS) OVER w AS {a}" for a in MACHINE_ATTRIBUTES)
_SAME = " AND ".join(f"{a} IS NOT DISTINCT FROM lag({a}) OVER w" for a in MACHINE_ATTRIBUTES)
MACHINE_ATTRIBUTE_HISTORY_SQL = f"""
WITH at_time AS (SELECT Mid, event_time, {_LATEST} FROM agent_events GROUP BY ALL),
filled AS (SELECT Mid, event_time, {_FILLED} FROM at_time
           WINDOW w AS (PARTITION BY Mid ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
marked AS (SELECT *, row_number() OVER w > 1 AND {_SAME} AS same FROM filled
           WINDOW w AS (PARTITION BY Mid ORDER BY event_time))
SELECT Mid, event_time AS valid_from, lead(event_time) OVER (PARTITION BY Mid ORDER BY event_time) AS valid_to,
       {", ".join(MACHINE_ATTRIBUTES)}
FROM marked WHERE NOT same
"""

_PARENTS = """
starts AS (
  SELECT Mid, SubPid, event_time, OptPid, SubFilePath FROM agent_events WHERE Tag = 'proc_exec' AND SubPid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Mid, SubPid, event_time
    ORDER BY EventId DESC NULLS LAST, OptPid DESC NULLS LAST, SubFilePath DESC NULLS LAST) = 1
), parents AS (
  SELECT s.*, p.SubPid AS parent_pid, p.event_time AS parent_time, p.SubFilePath AS parent_path
  FROM starts s ASOF LEFT JOIN starts p ON s.Mid = p.Mid AND s.OptPid = p.SubPid AND s.event_time > p.event_time
)"""

PROCESS_LINEAGE_SQL = f"""
WITH RECURSIVE {_PARENTS}, lineage AS (
  SELECT Mid, SubPid, event_time, SubFilePath, 0 AS depth, SubPid AS root_pid, event_time AS root_time, SubFilePath AS root_path
  FROM parents WHERE parent_time IS NULL
  UNION ALL
  SELECT c.Mid, c.SubPid, c.event_time, c.SubFilePath, l.depth + 1, l.root_pid, l.root_time, l.root_path
  FROM parents c JOIN lineage l ON c.Mid = l.Mid AND c.parent_pid = l.SubPid AND c.parent_time = l.event_time
)
SELECT * FROM lineage
"""

PROGRAM_PAIR_PREVALENCE_SQL = f"""
WITH {_PARENTS}, children AS (SELECT SubFilePath, count(DISTINCT Mid) AS child_machines FROM starts GROUP BY ALL)
SELECT parent_path, p.SubFilePath AS child_path, count(*) AS starts, count(DISTINCT Mid) AS machines,
       min(event_time) AS first_seen, any_value(child_machines) AS child_machines
FROM parents p JOIN children c ON p.SubFilePath IS NOT DISTINCT FROM c.SubFilePath
GROUP BY ALL
"""
