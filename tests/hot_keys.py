"""Run jobs on a skewed synthetic shop in which one hot key makes up a third of every key column.

    python -m tests.hot_keys FOLDER [JOB ...]

Auto-broadcast is disabled and Spark's size thresholds are scaled down with the data, so the plans
match those of a large cluster. The event log is then checked for single tasks that read all of a
hot key's rows and for executed plans that contain a forbidden operator. Prints those stages and
operators for each job as JSON. Runs all jobs if no job names are given.
"""

import json
import sys
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import SparkSession

from galleria import Shop, model, read_shop
from galleria.jobs import JOBS
from galleria.operators.frames import literal_dataframe, union_all
from galleria.plans.writes.policy import with_defaults
from galleria.sources.copy_writer import format_copy_header, encode_rows
from tests.support import FORBIDDEN_OPERATORS, requires_only_source

ROWS = 24_000
PARTITIONS = 32

SETTINGS = {
    "spark.sql.shuffle.partitions": PARTITIONS,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "48k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.shuffle.compress": False,
    "spark.shuffle.sort.bypassMergeThreshold": 1,
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.eventLog.enabled": True,
    "spark.eventLog.compress": False,
    "spark.eventLog.rolling.enabled": False,
    "spark.scheduler.listenerbus.eventqueue.capacity": 200_000,
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
}


def uniform_id_sql(column, cardinality):
    return f"pmod(xxhash64(id, '{column}'), {cardinality})"


def skewed_id_sql(column):
    """Return SQL for an id that is 0 for a third of the rows and uniformly distributed otherwise."""
    return (
        f"if({uniform_id_sql(f'{column}?', 3)} = 0, 0, {uniform_id_sql(column, ROWS)})"
    )


def one_of(column, *values):
    return (
        f"get(array({', '.join(values)}), int({uniform_id_sql(column, len(values))}))"
    )


def value_sql(column, data_type, hot_tenant):
    skewed_tenant_sql = one_of(column, *[hot_tenant] * 7, "1", "2", "3", "NULL")
    sql_by_column = {
        "id": "id",
        "write_id": "id",
        "tenant_id": f"if(id = 0, {hot_tenant}, {skewed_tenant_sql})",
        "session_tenant_id": "1",
        "gender": one_of(column, "'male'", "'female'"),
        "category": one_of(column, "'Apparel'", "'Footwear'"),
        "color_id": f"{uniform_id_sql(column, 5)} * 4",
        "size_id": f"{uniform_id_sql(column, 5)} * 4 + 1",
        "kind": "get(array('color', 'size', 'model', 'product_type'), int(id % 4))",
        "entity": "get(array('customer', 'stock', 'basket'), int(greatest(id % 5 - 2, 0)))",
        "op": "get(array('insert', 'update', 'delete', 'upsert', 'insert'), int(id % 5))",
    }
    sql_by_type = {
        "bigint": skewed_id_sql(column),
        "string": f"'text ' || {skewed_id_sql('text')}",
        "boolean": "id % 2 = 1",
        "timestamp": f"timestamp_seconds(1690000000 + {uniform_id_sql(column, 76_000_000)})",
        **dict.fromkeys(
            ("int", "smallint", model.MONEY_TYPE), f"1 + {uniform_id_sql(column, 3)}"
        ),
    }
    return sql_by_column.get(column) or sql_by_type.get(data_type, "NULL")


def write_hot_shop(spark, folder, hot_tenant):
    def generate_table(name, num_rows):
        columns = model.COLUMNS[name].items()
        exprs = (
            f"{value_sql(column, data_type, hot_tenant)} AS {column}"
            for column, data_type in columns
        )
        return with_defaults(spark.range(0, num_rows, 1, 8).selectExpr(*exprs), name)

    row_counts = dict.fromkeys(model.PROTECTED_TABLES, ROWS)
    row_counts |= {model.TENANTS: 4, model.LOOKUPS: 20, model.WRITES: 5 * ROWS}
    shop = Shop(
        spark,
        {name: generate_table(name, num_rows) for name, num_rows in row_counts.items()},
    )
    first_request = shop.writes.filter("write_id = 1").first()
    duplicates_df = literal_dataframe(
        spark, [first_request], model.get_schema_ddl(model.WRITES)
    )
    duplicates_df = duplicates_df.selectExpr(
        "*", f"explode(sequence(1, {ROWS})) AS copy"
    ).drop("copy")
    overrides = {
        model.WRITES: shop.writes.union(duplicates_df),
        model.DUMP_LINES: build_skewed_dump_lines(shop),
    }
    for name, df in shop.replace(overrides).items():
        df.repartition(8).write.parquet(f"{folder}/{name}.parquet")
    return folder


def build_skewed_dump_lines(shop):
    """Build dump lines for three tables, one file each, where a third of the lines share an id."""
    file_dfs = []
    for table in (model.CUSTOMERS, model.ORDERS, model.POSITIONS):
        skewed_df = (
            shop[table]
            .selectExpr(f"{skewed_id_sql('copies')} AS id", "* EXCEPT (id)")
            .coalesce(1)
        )
        header_df = literal_dataframe(
            shop.spark, [[format_copy_header(table, "shop")]], "line_text string"
        )
        lines_df = header_df.union(encode_rows(skewed_df, table)).coalesce(1)
        line_no_sql = "monotonically_increasing_id() + 1 AS line_no"
        file_dfs.append(
            lines_df.selectExpr(f"'{table}' AS file_name", line_no_sql, "line_text")
        )
    return union_all(file_dfs)


def plain_window(spark, source):
    """Positive control: a window query that is known to shuffle the hot key to a single task."""
    row_number_sql = "row_number() OVER (PARTITION BY article_id ORDER BY id)"
    return read_shop(spark, source).positions.selectExpr(row_number_sql)


def find_skewed_stages(event_log):
    """Return each job's forbidden operators and the stages in which one task received a hot key."""
    job_by_stage, rows_read = {}, defaultdict(list)
    job_by_execution = {}
    forbidden_by_execution = defaultdict(set)
    with event_log.open() as lines:
        for line in lines:
            if line.startswith('{"Event":"SparkListenerJobStart"'):
                event = json.loads(line)
                job_by_stage |= dict.fromkeys(
                    event["Stage IDs"], event["Properties"].get("job")
                )
                execution_id = event["Properties"].get("spark.sql.execution.id")
                job_by_execution[execution_id] = event["Properties"].get("job")
            elif '"sparkPlanInfo"' in line:
                if matches := [
                    operator for operator in FORBIDDEN_OPERATORS if operator in line
                ]:
                    forbidden_by_execution[str(json.loads(line)["executionId"])].update(
                        matches
                    )
            elif line.startswith('{"Event":"SparkListenerTaskEnd"'):
                event = json.loads(line)
                shuffle_metrics = event.get("Task Metrics", {}).get(
                    "Shuffle Read Metrics", {}
                )
                rows_read[event["Stage ID"]].append(
                    shuffle_metrics.get("Total Records Read", 0)
                )
    violations = {job: [] for job in job_by_stage.values() if job}
    for stage, rows_per_task in rows_read.items():
        if job_by_stage[stage] and max(rows_per_task) > max(
            ROWS / 5, 5 * sum(rows_per_task) / PARTITIONS
        ):
            violations[job_by_stage[stage]].append(
                (stage, max(rows_per_task), sum(rows_per_task))
            )
    for execution_id, operators in forbidden_by_execution.items():
        if job_by_execution.get(execution_id):
            violations[job_by_execution[execution_id]].extend(sorted(operators))
    return violations


def main(folder, *job_names):
    event_log_dir = Path(folder, "events")
    event_log_dir.mkdir(parents=True)
    path_conf = {
        "spark.eventLog.dir": str(event_log_dir),
        "spark.checkpoint.dir": f"{folder}/checkpoints",
    }
    spark = (
        SparkSession.builder.master("local[8]")
        .config(map=SETTINGS | path_conf)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    jobs = {
        name: JOBS[name]
        for name in job_names or JOBS
        if requires_only_source(JOBS[name])
    }
    jobs["plain_window"] = plain_window

    def run_job(name):
        is_migration = (
            ".migration." in jobs[name].__module__ and name != "copy_shared_goods"
        )
        spark.sparkContext.setLocalProperty("job", name)
        result_df = jobs[name](
            spark.newSession(), unassigned_path if is_migration else assigned_path
        )
        result_df.write.format("noop").mode("append").save()

    with ThreadPoolExecutor(4) as pool:
        folders = f"{folder}/assigned", f"{folder}/unassigned"
        assigned_path, unassigned_path = pool.map(
            write_hot_shop, [spark] * 2, folders, ["1", "NULL"]
        )
        list(pool.map(run_job, jobs))
    spark.stop()
    print(json.dumps(find_skewed_stages(next(event_log_dir.glob("local-*")))))


if __name__ == "__main__":
    main(*sys.argv[1:])
