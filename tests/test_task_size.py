"""Jobs over panels sort few rows in each task and leave the session's settings as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.operators import signals
from tidewater.plans import jobs


def largest_task(spark) -> int:
    """Rows in the largest of the tasks among which adaptive execution deals 20 million short rows."""
    dealt = spark.range(20_000_000).repartition("id").select(F.spark_partition_id().alias("task"))
    return dealt.groupBy("task").count().agg(F.max("count")).first()[0]


def test_a_job_deals_its_rows_to_more_tasks(spark):
    usual = largest_task(spark)
    sized = jobs.in_small_tasks(lambda session: session.createDataFrame([(largest_task(session),)], "rows long"))(spark).first()["rows"]
    assert 2 * sized < usual
    spread = {key: spark.conf.get(key, None) for key in workspace.SMALL_TASKS}
    assert spread["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] is None
    assert not set(spread.values()) & set(workspace.SMALL_TASKS.values())


def test_drawdown_is_stored_when_the_job_returns(spark, data_dir):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    plan = jobs.drawdown(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Scan parquet" in plan
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == before


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_joins_of_small_tasks_need_no_sorts(spark):
    def chain(session):
        sides = [session.range(1000).select("id", (F.col("id") * n).alias(f"x{n}")) for n in range(4)]
        joined = sides[0].join(sides[1], "id").join(sides[2], "id").join(sides[3], "id", "left")
        return session.createDataFrame([(executed_plan(joined),)], "plan string")

    with workspace.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = jobs.in_small_tasks(chain)(spark).first()["plan"]
    assert plan.count("ShuffledHashJoin") == 3 and "Sort" not in plan


def test_carry_is_not_broadcast_for_its_small_files(spark):
    key = "book_id long, instrument_id long, trade_date date"
    cells = spark.createDataFrame([], f"{key}, asset_ord int, mom double")
    plan = signals.score_cells(cells, spark.createDataFrame([], f"{key}, carry double"))._jdf.queryExecution().executedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join [book_id" in line and "trade_date" in line)
    assert "SortMergeJoin" in join
