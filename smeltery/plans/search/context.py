"""Build chat prompt context from retrieved usage rows and recent conversation turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from smeltery.functions.text import fill_template, format_plain_decimal
from smeltery.operators.ranking import top_k_per_group

# Prompt context templates.
NO_ROWS_MESSAGE = "No data found matching the query."
ROWS = "Retrieved {count} rows from the database:\n\n{blocks}"
ROW_TEMPLATE = (
    "Row {number}:\n"
    "  customer_id: {customer_id}\n"
    "  reading_date: {reading_date}\n"
    "  total_kwh_daily: {total_kwh_daily}\n"
    "  calculated_cost_daily: {calculated_cost_daily}\n\n"
)
NULL_PLACEHOLDER = "None"
QUESTION_TEMPLATE = "User asked: {text}\n"
ANSWER_TEMPLATE = "Assistant answered: {text}\n"


def build_answer_context(
    usage_df: DataFrame, queries_df: DataFrame, max_rows: int = 50
) -> DataFrame:
    """Format the highest-usage daily records matching each query's filters as numbered blocks.

    Avoids a cross join between queries and usage rows. A query's scope is an optional state and an
    optional plan, so each row belongs to at most four scopes. The top rows are computed once per
    scope. The kWh threshold can be applied afterwards because it only truncates that sorted list.
    """
    tiebreak_columns = ("customer_id", "reading_date", "calculated_cost_daily")
    order_by = [desc("total_kwh_daily"), *map(asc_nulls_last, tiebreak_columns)]
    records_df = usage_df.select(
        "state", "plan_name", "total_kwh_daily", *tiebreak_columns
    )
    candidates_df = top_k_per_group(
        records_df, ["state", "plan_name"], order_by, max_rows, "number"
    )
    wildcard = lit(None).cast("string")
    scope_keys = [
        _scope_key(state, plan)
        for state in (col("state"), wildcard)
        for plan in (col("plan_name"), wildcard)
    ]
    scoped_df = candidates_df.withColumn(
        "scope", explode(array_distinct(array(*scope_keys)))
    )
    top_rows_df = top_k_per_group(scoped_df, ["scope"], order_by, max_rows, "number")
    collected_rows = collect_list(
        struct("number", "total_kwh_daily", _format_row().alias("block"))
    )
    rows_by_scope_df = top_rows_df.groupBy("scope").agg(
        sort_array(collected_rows).alias("best")
    )

    kwh_threshold = coalesce("filter_total_kwh_daily", lit(float("-inf")))
    results_df = (
        queries_df.withColumn(
            "scope", _scope_key(col("filter_state"), col("filter_plan_name"))
        )
        .join(rows_by_scope_df, "scope", "left")
        .withColumn(
            "kept", F.filter("best", lambda row: row["total_kwh_daily"] > kwh_threshold)
        )
    )
    row_count = coalesce(array_size("kept"), lit(0))
    context_text = fill_template(
        ROWS, count=row_count, blocks=array_join("kept.block", "")
    )
    return results_df.select(
        col("query_id").alias("request_id"),
        row_count.alias("row_count"),
        when(row_count > 0, context_text).otherwise(NO_ROWS_MESSAGE).alias("context"),
    )


def build_conversation_context(
    turns_df: DataFrame,
    max_recent: int = 4,
    max_history: int = 10,
    max_answer_length: int = 150,
) -> DataFrame:
    """Return one row per conversation, with its latest messages as context for the next question.

    ``recent_context`` holds the last ``max_recent`` messages with long answers truncated, and is
    empty unless the conversation has more than two messages. ``history`` lists the last
    ``max_history`` messages in full. Only these latest messages are shuffled, regardless of
    conversation length.
    """
    is_message = col("role").isin("user", "assistant") & col("text").isNotNull()
    counts_df = turns_df.groupBy("conv_id").agg(
        count_if(is_message).alias("message_count")
    )
    sort_columns = ("turn", "role", "text")
    newest_first = [desc(name) for name in sort_columns]
    latest_df = top_k_per_group(
        turns_df.filter(is_message),
        ["conv_id"],
        newest_first,
        max(max_recent, max_history),
        "age",
    )
    chronological_messages = sort_array(
        collect_list(struct("age", "role", "text")), asc=False
    )
    messages_df = latest_df.groupBy("conv_id").agg(
        chronological_messages.alias("messages")
    )

    def format_message(message: Column) -> Column:
        text = message["text"]
        truncated_text = concat(left(text, lit(max_answer_length)), lit("..."))
        answer = when(length(text) > max_answer_length, truncated_text).otherwise(text)
        question = when(
            message["role"] == "user", fill_template(QUESTION_TEMPLATE, text=text)
        )
        return question.otherwise(fill_template(ANSWER_TEMPLATE, text=answer))

    def get_latest_messages(count: int) -> Column:
        return F.filter("messages", lambda message: message["age"] <= count)

    recent_context = array_join(
        transform(get_latest_messages(max_recent), format_message), ""
    )
    history_lines = transform(
        get_latest_messages(max_history),
        lambda m: concat(m["role"], lit(": "), m["text"]),
    )
    return counts_df.join(messages_df, "conv_id", "left").select(
        "conv_id",
        "message_count",
        when(col("message_count") > 2, recent_context)
        .otherwise("")
        .alias("recent_context"),
        coalesce(history_lines, array()).alias("history"),
    )


def _scope_key(state: Column, plan: Column) -> Column:
    return struct(state.alias("state"), plan.alias("plan"))


def _format_row() -> Column:
    values = {
        "customer_id": col("customer_id"),
        "reading_date": col("reading_date").cast("string"),
        "total_kwh_daily": format_plain_decimal(col("total_kwh_daily")),
        "calculated_cost_daily": format_plain_decimal(col("calculated_cost_daily")),
    }
    display_values = {
        name: coalesce(value, lit(NULL_PLACEHOLDER)) for name, value in values.items()
    }
    return fill_template(ROW_TEMPLATE, number=col("number"), **display_values)
