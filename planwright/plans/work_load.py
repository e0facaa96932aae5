"""Transform pending steps into work items: type conversion, deduplication, id assignment and status seeding.

The work list holds one item per order and category. For each key, the first valid step in load
order is inserted unless the key already exists. An invalid step does not block later valid ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    upper,
    when,
)

from planwright.functions.dates import format_iso_date
from planwright.functions.numbers import to_double_or_zero, percent
from planwright.functions.text import blank_to_null, code, strip, to_string_or_empty
from planwright.operators.dedupe import first_per_key
from planwright.operators.joins import (
    semi_join,
    skew_join,
    repartition_for_join,
    with_exists_flag,
)
from planwright.operators.number_sets import BitmapSet
from planwright.operators.ordered import assign_ids
from planwright.plans.backlog import (
    DESCRIPTION_COLUMNS,
    LINE_TEXT_COLUMNS,
    QUANTITY_COLUMNS,
    BacklogSnapshot,
    build_slim_steps,
    classify_step,
)
from planwright.rules import DONE, DEFAULT_RULES, WAITING, Rules
from planwright.schemas import WORK_ITEMS, WORK_STATUS, Tables
from planwright.sources.scratch import materialize, materialize_with_count

ITEM_KEY = ["order_no", "category"]
LOAD_SORT_COLUMNS = ["product_code", "process_code", "line_seq"]
PROGRESS_COLUMNS = ["state", "produced_qty", "to_produce_qty"]

INSERTED = "inserted"
EXCLUDED = "excluded"
DUPLICATE = "duplicate"
REJECTED = "rejected"

_NUMERIC_COLUMNS = (*QUANTITY_COLUMNS, "unit_price", "run_time")
_TEXT_COLUMNS = ("order_note", "product_code", "product_detail", "customer_name")


def to_work_rows(pending: DataFrame) -> DataFrame:
    """Convert pending steps to the work list's types and defaults.

    Values that do not fit their numeric target type become null, and `reject_reason` names the first such column.
    """
    converted = pending.withColumns(
        {
            **{name: _cast_to_target_type(name) for name in _NUMERIC_COLUMNS},
            **{name: to_string_or_empty(name) for name in _TEXT_COLUMNS},
            "order_ts": format_iso_date("order_ts"),
            "due_ts": format_iso_date("due_ts"),
            "process_code": strip(to_string_or_empty("process_code")),
            "process_desc": blank_to_null("process_desc"),
            "reject_reason": _reject_reason(),
        }
    )
    return converted.withColumnsRenamed(
        {"order_ts": "order_date", "due_ts": "due_date"}
    )


def _cast_to_target_type(name: str) -> Column:
    """Cast a column to its target type. Integers truncate toward zero; decimals round half away from zero."""
    return to_double_or_zero(name).try_cast(WORK_ITEMS.columns[name])


def _reject_reason() -> Column:
    return coalesce(
        *[when(_cast_to_target_type(name).isNull(), name) for name in _NUMERIC_COLUMNS]
    ).alias("reject_reason")


def is_valid() -> Column:
    return isnull("reject_reason")


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames based on `reject_reason`."""
    return df.filter(is_valid()), df.filter(~is_valid())


def is_excluded_category(rules: Rules) -> Column:
    """Return a predicate for rows whose category is excluded from loading."""
    return upper(strip("category")).isin(
        *[category.upper() for category in rules.skipped_categories]
    )


def select_load_candidates(
    pending: DataFrame, items: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select the first valid step per key and every invalid step, without the line text columns.

    `steps` counts the pending steps that a row represents. `skipped` flags excluded categories,
    and `wanted` flags rows that are not skipped and whose key is not already in `items`.
    """
    return _with_load_flags(
        with_exists_flag(
            _dedupe_valid_steps(pending.drop(*LINE_TEXT_COLUMNS)),
            items,
            ITEM_KEY,
            "stored",
        ),
        rules,
    )


def select_narrow_candidates(
    snapshot: BacklogSnapshot,
    erp: Tables,
    items: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Select a snapshot's load candidates without date or text columns, keeping numeric values only for quarantine.

    Lines are joined to their order's existing categories before the fan-out to steps. Steps with existing keys are
    only counted, so their order number is set to null, letting each task pre-aggregate them before the shuffle.
    """
    relevant_items = items.filter(
        col("category").isin(rules.default_category, *rules.named_categories)
    )
    stored_categories = relevant_items.groupBy("order_no").agg(
        sort_array(collect_set("category")).alias("stored")
    )
    steps = build_slim_steps(
        snapshot._replace(
            lines=skew_join(snapshot.lines, stored_categories, "order_no", "left")
        ),
        erp,
        rules,
    )
    is_stored = array_contains("stored", col("category")).eqNullSafe(True)
    # A step with all-null numeric columns is valid, so nulling them on valid steps does not affect validation.
    masked_numerics = {
        name: when(col("invalid"), col(name)) for name in _NUMERIC_COLUMNS
    }
    narrow_steps = steps.withColumn(
        "invalid", _reject_reason().isNotNull()
    ).withColumns(
        {
            **masked_numerics,
            "stored": is_stored,
            "order_no": when(~is_stored, col("order_no")),
        }
    )
    return _with_load_flags(_dedupe_valid_steps(narrow_steps.drop("invalid")), rules)


def _dedupe_valid_steps(steps: DataFrame) -> DataFrame:
    validated = steps.select("*", _reject_reason()).withColumn(
        "apart", when(~is_valid(), struct(LOAD_SORT_COLUMNS))
    )
    return first_per_key(
        validated, [*ITEM_KEY, "apart"], LOAD_SORT_COLUMNS, count_as="steps"
    ).drop("apart")


def _with_load_flags(candidates: DataFrame, rules: Rules) -> DataFrame:
    is_skipped = is_excluded_category(rules)
    return candidates.withColumns(
        {"skipped": is_skipped, "wanted": ~is_skipped & ~col("stored")}
    ).drop("stored")


def numbered_winners(
    wanted: DataFrame, start_after: int, size: int | None = None
) -> DataFrame:
    """Return the valid candidates in `wanted` with consecutive ids, assigned by order number and then load order."""
    return assign_ids(
        wanted.filter(is_valid()), ["order_no", *LOAD_SORT_COLUMNS], start_after, size
    )


def with_details(
    numbered_steps: DataFrame, wanted: DataFrame, snapshot: BacklogSnapshot, size: int
) -> DataFrame:
    """Enrich the `size` numbered steps selected from `wanted` with their process, line and order columns.

    An order has at most one selected step per category, so its lines and header fit in one small row.
    """
    lines = BitmapSet(wanted.filter(is_valid()), "line_seq").inside(
        snapshot.lines, "line_seq"
    )
    line_struct = struct(*lines.drop("order_no", "product_code").columns)
    lines_by_order = (
        repartition_for_join(lines, "order_no", size)
        .groupBy("order_no")
        .agg(collect_list(line_struct).alias("lines"))
    )
    orders = lines_by_order.join(snapshot.orders, "order_no")
    steps = numbered_steps.select(
        "id", *ITEM_KEY, *LOAD_SORT_COLUMNS, "variant"
    ).withColumnRenamed("line_seq", "line")
    return (
        skew_join(
            steps,
            snapshot.processes.drop("category"),
            ["process_code", "variant"],
            "left",
        )
        .join(orders, "order_no")
        .select(
            "*",
            inline(
                F.filter(
                    "lines", lambda order_line: order_line["line_seq"] == col("line")
                )
            ),
        )
        .drop("lines", "line", "variant")
    )


def get_rejected_rows(wanted: DataFrame) -> DataFrame:
    """Return invalid candidates that would otherwise be inserted. Those after their key's first valid step count as duplicates."""
    valid, invalid = split_rejects(wanted)
    # Invalid rows are rare, so shuffle only the valid rows that share their keys.
    valid_in_affected_orders = BitmapSet(invalid, "order_no").inside(valid, "order_no")
    first_valid = semi_join(
        valid_in_affected_orders, invalid.select(ITEM_KEY).distinct(), ITEM_KEY
    )
    first_valid = first_valid.select(
        *ITEM_KEY, struct(LOAD_SORT_COLUMNS).alias("winner")
    )
    is_rejected = isnull("winner") | (struct(LOAD_SORT_COLUMNS) <= col("winner"))
    return (
        skew_join(invalid, first_valid, ITEM_KEY, "left")
        .filter(is_rejected)
        .drop("winner")
    )


def get_max_id(items: DataFrame, status: DataFrame) -> int:
    """Return the maximum id across both tables, or 0. Orphaned status rows count, so their ids are not reused."""
    return (
        items.select("id").union(status.select("id")).agg(F.max("id")).first()[0] or 0
    )


def preview_loaded_items(
    pending: DataFrame,
    items: DataFrame,
    status: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the work items as they would be after a sync, without descriptions. Target tables are not modified."""
    candidates = select_load_candidates(
        pending.drop(*DESCRIPTION_COLUMNS), items, rules
    )
    steps_to_insert, row_count = materialize_with_count(
        candidates.filter(col("wanted") & is_valid())
    )
    numbered_steps = numbered_winners(
        steps_to_insert, get_max_id(items, status), row_count
    )
    new_items = to_work_rows(
        numbered_steps.withColumns({name: lit("") for name in DESCRIPTION_COLUMNS})
    )
    return items.unionByName(WORK_ITEMS.conform(new_items)).drop(*DESCRIPTION_COLUMNS)


def seed_status_rows(items: DataFrame, status: DataFrame) -> DataFrame:
    """Return each item with its seeded status row, the `action` taken and a `changed` flag.

    Items without a status row get a new one. If either quantity is null, both are reset and all
    other values entered by the shop floor are preserved. Orphaned status rows are not returned.
    """
    joined = items.join(status.withColumn("tracked", lit(True)), "id", "left")
    is_new = isnull("tracked")
    is_incomplete = isnull("produced_qty") | isnull("to_produce_qty")
    matches_seed = col("produced_qty").eqNullSafe(0) & col("to_produce_qty").eqNullSafe(
        col("ordered_qty")
    )
    return joined.withColumns(
        {
            "state": when(is_new, WAITING).otherwise(col("state")),
            "produced_qty": when(is_incomplete, 0).otherwise(col("produced_qty")),
            "to_produce_qty": when(is_incomplete, col("ordered_qty")).otherwise(
                col("to_produce_qty")
            ),
            "action": when(is_new, "insert")
            .when(is_incomplete, "reset")
            .otherwise("unchanged"),
            "changed": is_incomplete & ~matches_seed,
        }
    )


def build_work_list(planning: Tables, previous_items: DataFrame) -> DataFrame:
    """Join stored items to their progress. `is_new` flags items whose id is not in `previous_items`."""
    return (
        planning.read(WORK_ITEMS)
        .join(previous_items.select("id", lit(False).alias("is_new")), "id", "left")
        .fillna({"is_new": True})
        .join(planning.read(WORK_STATUS).select("id", *PROGRESS_COLUMNS), "id", "left")
    )


def classify_load_outcomes(
    pending: DataFrame, items: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each pending step with its load `outcome`: inserted, excluded, duplicate or rejected."""
    outcomes = _with_outcome(_assign_step_ids(pending), items, rules)
    return outcomes.select(
        "line_seq", "order_no", "product_code", "process_code", "category", "outcome"
    )


def stored_keys(items: DataFrame) -> DataFrame:
    """Return the distinct keys of stored items, treating a null category as an empty string."""
    return items.select("order_no", to_string_or_empty("category")).distinct()


def summarize_load(outcomes: DataFrame, items: DataFrame) -> DataFrame:
    """Return a single row of load statistics and outcome counts."""
    keys = stored_keys(items).select(lit(True).alias("stored_key"))

    def count_outcomes(*wanted: str) -> Column:
        return count_if(col("outcome").isin(*wanted))

    return outcomes.unionByName(keys, allowMissingColumns=True).agg(
        count("outcome").alias("processed"),
        count_distinct("order_no").alias("distinct_orders"),
        count("stored_key").alias("stored_keys"),
        count_outcomes(INSERTED).alias("inserted"),
        count_outcomes(EXCLUDED, DUPLICATE, REJECTED).alias("skipped"),
        count_outcomes(EXCLUDED).alias("excluded"),
        count_outcomes(DUPLICATE).alias("duplicates"),
        count_outcomes(REJECTED).alias("rejected"),
        percent(count_outcomes(INSERTED), count("outcome")).alias("inserted_pct"),
    )


def compare_keyword_rules(
    pending: DataFrame, items: DataFrame, standard: Rules, trial: Rules
) -> DataFrame:
    """Count outcomes per category under standard and trial keyword rules. `pending` must be classified by the standard rules."""
    reclassified = pending.withColumn(
        "trial_category", classify_step("process_desc", trial)
    )
    steps = _assign_step_ids(reclassified, "trial_category")
    standard_outcomes = _with_outcome(steps, items, standard).withColumn(
        "trial", lit(False)
    )
    trial_steps = steps.withColumns(
        {"category": col("trial_category"), "trial": lit(True)}
    )
    return (
        standard_outcomes.unionByName(_with_outcome(trial_steps, items, trial))
        .groupBy("category", "outcome")
        .agg(
            count_if(~col("trial")).alias("standard_rows"),
            count_if("trial").alias("trial_rows"),
        )
    )


def _assign_step_ids(pending: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns that determine outcomes, add a unique `step_id`, and materialize to keep the ids stable."""
    step_id = monotonically_increasing_id().alias("step_id")
    return materialize(
        pending.select(
            *ITEM_KEY, *LOAD_SORT_COLUMNS, _reject_reason(), step_id, *extra_columns
        )
    )


def _with_outcome(steps: DataFrame, items: DataFrame, rules: Rules) -> DataFrame:
    sort_key = struct(*LOAD_SORT_COLUMNS, "step_id")
    first_valid = steps.groupBy(ITEM_KEY).agg(
        F.min(when(is_valid(), sort_key)).alias("winner")
    )
    outcome = (
        when(is_excluded_category(rules), EXCLUDED)
        .when(col("stored") | (col("winner") < sort_key), DUPLICATE)
        .when(is_valid(), INSERTED)
        .otherwise(REJECTED)
    )
    keys = with_exists_flag(first_valid, items, ITEM_KEY, "stored")
    return skew_join(steps, keys, ITEM_KEY).withColumn("outcome", outcome)


def normalize_product_code() -> Column:
    """Normalize the product code for use as a join key between work items and order lines."""
    return to_string_or_empty(code("product_code")).alias("product")


def refreshed_items(
    pending: DataFrame, items: DataFrame, status: DataFrame
) -> DataFrame:
    """Return all stored items with the `action` taken, refreshing due dates and quantities on unfinished ones."""
    refresh_columns = ["due_date", *QUANTITY_COLUMNS]
    join_key = [*ITEM_KEY, "product"]
    valid, _ = split_rejects(to_work_rows(pending))
    update_candidates = valid.select(
        *ITEM_KEY,
        normalize_product_code(),
        "line_seq",
        struct(*refresh_columns).alias("current"),
    )
    updates = first_per_key(update_candidates, join_key, ["line_seq"])
    items_with_state = items.join(status.select("id", "state"), "id", "left").select(
        "*", normalize_product_code()
    )
    action = (
        when(col("state") == DONE, "done")
        .when(isnull("current"), "unmatched")
        .when(struct(*refresh_columns) == col("current"), "unchanged")
        .otherwise("updated")
    )
    is_updated = col("action") == "updated"
    return (
        skew_join(items_with_state, updates, join_key, "left")
        .withColumn("action", action)
        .withColumns(
            {
                name: when(is_updated, col(f"current.{name}")).otherwise(col(name))
                for name in refresh_columns
            }
        )
        .select(*items.columns, "action")
    )


def find_untracked_products(pending: DataFrame, items: DataFrame) -> DataFrame:
    """Find pending products that have no work item because another product uses the same order and category key."""
    product_key = [*ITEM_KEY, "product"]
    lines = pending.groupBy(
        *ITEM_KEY, normalize_product_code(), "line_seq", "pending_qty"
    ).agg(count("*").alias("steps"))
    products = lines.groupBy(product_key).agg(
        F.sum("steps").alias("step_rows"), F.sum("pending_qty").alias("pending_qty")
    )
    untracked_products = products.join(
        items.select(*ITEM_KEY, normalize_product_code()).distinct(),
        product_key,
        "left_anti",
    )
    covering_items = items.groupBy(ITEM_KEY).agg(F.min("id").alias("covering_id"))
    return skew_join(
        untracked_products, covering_items, ITEM_KEY, "left"
    ).withColumnRenamed("product", "product_code")
