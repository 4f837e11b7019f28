"""Split text files into records in parallel, even when quoted fields contain line breaks.

Spark's CSV reader assigns such a file to a single task, since a task cannot know whether its split starts inside
quotes. However, a line can only preserve, toggle or reset the quote state. These transitions compose, first within
each split and then across the splits of a file, so a prefix scan gives every line's state without a sequential read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namebridge.functions.delimited import has_unclosed_quote, split_records
from namebridge.plans.ordering import running_total
from namebridge.plans.staging import write_and_read


def read_records(lines_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return the ``file``, sortable ``place`` and text of each ``record``, given materialized ``read_lines`` output.

    A record's ``flaw`` is 'unclosed_quote', 'record_too_long' or null. Oversized records keep only their first line.
    """
    if lines_df.where(has_unclosed_quote("value")).isEmpty():
        chunks_df = lines_df.selectExpr("*", "string(NULL) AS flaw")
    else:
        chunks_df = _join_multiline_records(
            write_and_read(_with_quote_states(lines_df)), max_record_bytes
        )
    # A bare carriage return also terminates a record.
    return (
        chunks_df.withColumn("records", split_records("value"))
        .selectExpr(
            "*", "size(records) - 1 AS last", "posexplode(records) AS (part, record)"
        )
        .selectExpr(
            "file",
            "struct(at.*, part) AS place",
            "record",
            "if(part = last, flaw, NULL) AS flaw",
        )
    )


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` flags for whether each line starts and ends inside quotes."""
    transitions = {
        "from_outside": has_unclosed_quote("value").cast("int"),
        "from_inside": has_unclosed_quote(F.concat(F.lit('"'), "value")).cast("int"),
    }
    line_states_df = _with_prefix_transitions(
        lines_df.withColumns({"split": F.col("at.split"), **transitions}),
        ["file", "split"],
        "at",
    )
    splits_df = line_states_df.groupBy("file", "split").agg(
        *(
            F.expr(
                f"max_by(if(earlier_{start_state} = 1, from_inside, from_outside), at) AS {start_state}"
            )
            for start_state in transitions
        )
    )
    split_states_df = _with_prefix_transitions(splits_df, ["file"], "split")
    return (
        line_states_df.join(
            split_states_df.selectExpr(
                "file", "split", "earlier_from_outside AS entry"
            ),
            ["file", "split"],
        )
        .withColumn(
            "starts_inside",
            F.expr("if(entry = 1, earlier_from_inside, earlier_from_outside) = 1"),
        )
        .withColumn(
            "ends_inside", F.expr("if(starts_inside, from_inside, from_outside) = 1")
        )
        .select(*lines_df.columns, "starts_inside", "ends_inside")
    )


def _with_prefix_transitions(
    transitions_df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Add the quote state (1 for inside) after all preceding transitions, starting from outside and from inside."""
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A reset is equivalent to starting from this initial state and applying only the toggles.
    effective_initial_state = F.expr(
        "if(from_outside = from_inside, from_outside + flips, NULL)"
    )
    return (
        transitions_df.withColumn(
            "flips",
            F.count_if(F.expr("from_outside > from_inside")).over(preceding_window),
        )
        .withColumn(
            "as_if",
            F.last(effective_initial_state, ignorenulls=True).over(preceding_window),
        )
        .withColumn("earlier_from_outside", F.expr("(coalesce(as_if, 0) + flips) % 2"))
        .withColumn("earlier_from_inside", F.expr("(coalesce(as_if, 1) + flips) % 2"))
    )


def _join_multiline_records(lines_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate the lines spanned by a multiline quoted field. Only those lines are shuffled."""
    single_line_df = lines_df.where("NOT (starts_inside OR ends_inside)").selectExpr(
        "file", "at", "value", "NULL AS flaw"
    )
    multiline_df = lines_df.where("starts_inside OR ends_inside").withColumn(
        "opens", F.expr("int(NOT starts_inside)")
    )
    multiline_df = running_total(multiline_df, "opens", "file", "at").withColumnRenamed(
        "running_total", "chunk"
    )
    too_long = F.sum(F.octet_length("value") + 1) > max_record_bytes
    error_code = F.when(F.every("ends_inside"), "unclosed_quote").when(
        too_long, "record_too_long"
    )
    chunks_df = multiline_df.groupBy("chunk").agg(
        too_long.alias("too_long"), error_code.alias("flaw")
    )
    grouped_df = (
        multiline_df.join(write_and_read(chunks_df), "chunk")
        .where("opens = 1 OR NOT too_long")
        .groupBy("chunk", "file", "flaw")
        .agg(
            F.min("at").alias("at"),
            F.sort_array(F.collect_list(F.struct("at", "value"))).alias("lines"),
        )
    )
    return single_line_df.union(
        grouped_df.select("file", "at", F.concat_ws("\n", "lines.value"), "flaw")
    )
