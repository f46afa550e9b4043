"""Reports over the loaded star and the cleaned rows: what the warehouse is for.

All are aggregations that combine before they shuffle, so a branch or product
that holds a large share of the rows never lands whole in one task. Members are
told apart by name (and price), never by ID alone: stored dimensions may give
one ID to several of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.keys import number_by_position
from starledger.sources.sheets import OK


def exact_sum(amount: str) -> Column:
    """Sum of doubles as exact decimals, so that the total does not depend on
    the order of partial sums; totals beyond a decimal are summed as doubles."""
    exact = F.col(amount).try_cast("decimal(38,10)")
    total = F.when(F.count(exact) == F.count(amount), F.try_sum(exact).cast("double"))
    return F.coalesce(total, F.sum(amount))


def branch_spend_by_type(facts: DataFrame) -> DataFrame:
    """Monthly spend per branch and expense type: total amount and number of
    fact rows (equal fact rows each count)."""
    month = F.trunc("Date_ID", "month").alias("Month")
    return facts.groupBy("Branch_ID", month, "Expense_Type_ID", "Expense_Name").agg(
        exact_sum("Amount_Spent").alias("Amount_Spent"), F.count(F.lit(1)).alias("facts")
    )


def stock_by_product(facts: DataFrame) -> DataFrame:
    """Latest stock level per branch and product: the fact of the latest
    snapshot date (the highest run on a tie)."""
    last = F.max(F.struct("Date_ID", "run_id", "Stock_Level")).alias("last")
    return facts.groupBy("Branch_ID", "Product_ID", "Product_Name", "Unit_Price").agg(last).select(
        "Branch_ID", "Product_ID", "Product_Name", "Unit_Price", "last.*"
    )


def reject_summary(rejects: DataFrame, audit: DataFrame) -> DataFrame:
    """Rejected rows per run, kind and reason, with their share of all data
    rows of the run's fetched workbooks (rejected plus kept rows)."""
    per_reason = rejects.groupBy("run_id", "kind", "reason").agg(F.count(F.lit(1)).alias("rows"))
    rejected = rejects.groupBy("run_id", "kind").agg(F.count(F.lit(1)).alias("_rejected"))
    kept = audit.select("run_id", "kind", F.col("kept").alias("_kept"))
    totals = rejected.join(kept, ["run_id", "kind"], "left").select(
        "run_id", "kind", (F.col("_rejected") + F.coalesce(F.col("_kept"), F.lit(0))).alias("_total")
    )
    out = per_reason.join(totals, ["run_id", "kind"])
    return out.select("run_id", "kind", "reason", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def stock_movement(kept: DataFrame) -> DataFrame:
    """Levels of each branch's products against its snapshot before.

    A snapshot is a run's kept stock rows of one branch; products that are new
    or gone have no level on one side, which counts as 0 in ``Change``.
    """
    order = Window.partitionBy("Branch_ID").orderBy("InventoryDate", "run_id")
    snapshots = kept.select("run_id", "Branch_ID", "InventoryDate").distinct().select(
        "run_id", "Branch_ID", F.col("InventoryDate").alias("Date_ID"), F.lag("run_id").over(order).alias("before"),
        F.struct(F.lead("run_id").over(order).alias("run_id"), F.lead("InventoryDate").over(order).alias("Date_ID")).alias("next"),
    )
    rows = kept.select("run_id", "Branch_ID", "Description", "Cost", "QtyOutStock").join(snapshots, ["run_id", "Branch_ID"])
    nothing = F.lit(None).cast("long")
    # Every row counts in its own snapshot and, as the level before, in the next.
    sides = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("run_id")).alias("run_id"), "Date_ID", nothing.alias("old"), F.col("QtyOutStock").alias("new")),
        F.struct("next.run_id", "next.Date_ID", F.col("QtyOutStock").alias("old"), nothing.alias("new")),
    )
    moved = rows.select("Branch_ID", F.col("Description").alias("Product_Name"), F.col("Cost").alias("Unit_Price"), F.inline(sides))
    levels = moved.where("run_id is not null").groupBy("run_id", "Branch_ID", "Product_Name", "Unit_Price", "Date_ID").agg(
        F.max("old").alias("Previous_Level"), F.max("new").alias("Stock_Level")
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return levels.withColumn("Change", zero("Stock_Level") - zero("Previous_Level"))


def stock_value(kept: DataFrame) -> DataFrame:
    """Value of each branch's stock at every snapshot, with the number of
    products listed and out of stock."""
    return kept.groupBy("run_id", "Branch_ID", F.col("InventoryDate").alias("Date_ID")).agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("QtyOutStock") == 0).alias("out_of_stock"),
        F.sum(F.col("Cost") * F.col("QtyOutStock")).alias("Stock_Value"),
    )


def price_history(kept: DataFrame) -> DataFrame:
    """When, and by how many branches, each product was listed at each price."""
    return kept.groupBy(F.col("Description").alias("Product_Name"), F.col("Cost").alias("Unit_Price")).agg(
        F.min("InventoryDate").alias("first_date"), F.max("InventoryDate").alias("last_date"),
        F.count_distinct("Branch_ID").alias("branches"),
    )


def branch_freshness(files: DataFrame) -> DataFrame:
    """Per branch and kind: when a file was last read, how many fetches failed
    since, and how the last one ended. ``files`` has one row per fetch."""
    key, at = ["Branch_ID", "kind"], F.struct("fetched_at", "src_id")
    ends = files.groupBy(*key).agg(
        F.max(F.when(F.col("status") == OK, at)).alias("read"), F.max_by("status", at).alias("latest_status")
    )
    since = F.count_if(F.col("read").isNull() | (at > F.col("read")))
    return files.select(*key, "fetched_at", "src_id").join(ends, key).groupBy(
        *key, F.col("read.fetched_at").alias("last_read_at"), "latest_status"
    ).agg(since.alias("failed_since")).select(*key, "last_read_at", "failed_since", "latest_status")


def load_run_report(files: DataFrame, fact_counts: DataFrame) -> DataFrame:
    """Outcome of every run, with each skipped file and why.

    ``files`` has one row per manifest entry with its ``status``;
    ``fact_counts`` the number of ``facts`` per ``run_id`` and ``kind``.
    """
    skipped = F.array_sort(F.collect_list(F.when(F.col("status") != OK, F.struct("src_id", "status"))))
    runs = files.groupBy("run_id", "kind").agg(F.count(F.lit(1)).alias("files"), skipped.alias("skipped"))
    facts = F.coalesce(F.col("facts"), F.lit(0))
    outcome = F.when(F.size("skipped") == F.col("files"), "nothing_read").when(facts == 0, "no_facts").otherwise("loaded")
    return runs.join(fact_counts, ["run_id", "kind"], "left").select(
        "run_id", "kind", outcome.alias("outcome"), "files", "skipped", facts.alias("facts")
    )


def repair_ids(members: DataFrame, id_col: str) -> DataFrame:
    """``members`` with ``shared`` and ``new_id``: every member whose ID others
    have too gets one of its own after the largest, in the order of ID and name;
    all others keep theirs. Repairing again changes nothing."""
    names = [c for c in members.columns if c != id_col]
    owners = members.groupBy(F.col(id_col).alias("_id")).count()
    marked = members.join(owners, F.col(id_col) == F.col("_id")).withColumn("shared", F.col("count") > 1).drop("_id", "count")
    largest = members.agg(F.max(id_col)).first()[0] or 0
    renewed = number_by_position(marked.where("shared"), [id_col, *names], "new_id", start_after=int(largest))
    return marked.where("not shared").withColumn("new_id", F.col(id_col)).unionByName(renewed)


def double_payments(facts: DataFrame) -> DataFrame:
    """Expenses of one branch, day, type and amount that stand in more than one
    sheet row, with the positions of these rows in order."""
    same = facts.groupBy("Branch_ID", "Date_ID", "Expense_Name", "Amount_Spent").agg(
        F.count(F.lit(1)).alias("payments"), F.array_sort(F.collect_list(F.struct("src_id", "row_no"))).alias("entries")
    )
    files = F.size(F.array_distinct("entries.src_id")).cast("long")
    return same.where("payments > 1").select(
        "Branch_ID", "Date_ID", "Expense_Name", "Amount_Spent", "payments", files.alias("files"), "entries"
    )
