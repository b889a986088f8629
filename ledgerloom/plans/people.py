"""People behind customer ids, and what they are likely to buy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.groups import linked_groups
from ledgerloom.sources.intermediate import stored

_PRIOR = 10  # customers like all others that each group of similar ones is mixed with


def _without_some(name: Column, most: int) -> Column:
    """A name, and what is left of it without up to ``most`` of its characters."""
    found = F.array(name)
    for _ in range(most):
        fewer = F.transform(
            found,
            lambda text: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
            ),
        )
        found = F.array_distinct(F.concat(found, F.flatten(fewer)))
    return found


def resolve_customers(customers: DataFrame, max_edits: int = 1) -> DataFrame:
    """``customer_id``, ``person_id`` (the smallest id of the same person) and ``id_count``.

    ``customers`` are rows of the customer dimension. Two ids belong to one person if they
    share a birth date and their names differ in at most ``max_edits`` characters, without
    regard to case and white space, or if others link them. Such names have a form in common
    once up to that many characters are left out. So only names with a common form and birth
    date meet, and equal ones meet once, however common the birth date is.
    """
    has_text = lambda name: F.regexp_replace(name, r"(?U)\s", "") != ""
    name = F.lower(F.regexp_replace(F.concat("first_name", "last_name"), r"(?U)\s", ""))
    named = customers.where(has_text("first_name") & has_text("last_name") & F.col("birthdate").isNotNull())
    named = stored(named.select("customer_id", "birthdate", name.alias("name")).distinct(), "names")
    people = named.groupBy("birthdate", "name").agg(F.min("customer_id").alias("first"))
    same = named.join(people, ["birthdate", "name"]).select("customer_id", "first")

    forms = people.select("birthdate", "name", "first", F.explode(_without_some(F.col("name"), max_edits)).alias("form"))
    forms = stored(forms, "name-forms")
    others = forms.select("birthdate", "form", F.col("name").alias("other_name"), F.col("first").alias("other"))
    near = forms.join(others, ["birthdate", "form"]).where("name < other_name")
    near = near.where(F.levenshtein("name", "other_name") <= max_edits).select("first", "other")

    ids = customers.select("customer_id").distinct()
    groups = linked_groups(same.union(near).where("customer_id <> first").distinct())
    people = ids.join(groups, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("smallest", "customer_id").alias("person_id")
    )
    people = stored(people, "people")
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("id_count")), "person_id").select(
        "customer_id", "person_id", "id_count"
    )


def _alike(order_days: Column, days_since: Column) -> list[Column]:
    """Customers who bought about as often, and about as long ago, are alike: fewer than 200 groups."""
    log = lambda n, most: F.least(F.floor(F.log2(n)), F.lit(most)).cast("int")
    return [log(order_days, 10).alias("often"), log(days_since + 1, 12).alias("ago")]


def customer_value_forecast(sales: DataFrame, until: dt.date | None = None, horizon_days: int = 180) -> DataFrame:
    """``return_probability`` and ``expected_spend`` of every buying customer in the days after ``until``.

    Learned from the last ``horizon_days`` up to ``until``: how many customers, who had then
    bought as often and as lately as others have now, came back, and on how many days. A
    customer's own spend per order day, mixed with one average day, gives the amount. Lines
    after ``until`` (by default the latest order date), undated lines and lines without a
    customer don't count. Without older purchases to learn from, nobody is expected back.
    """
    lines = sales.where("sls_cust_id is not null and sls_order_dt is not null")
    until = until or lines.agg(F.max("sls_order_dt")).first()[0] or dt.date(1970, 1, 1)
    now, then = F.lit(until), F.date_sub(F.lit(until), horizon_days)
    days = lines.where(F.col("sls_order_dt") <= now).groupBy(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day"))
    days = days.agg(F.greatest(F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)), F.lit(0)).alias("spend"))
    before = F.col("day") <= then
    customers = days.groupBy("customer_id").agg(
        F.count("*").alias("order_days"),
        F.max("day").alias("last"),
        F.sum("spend").alias("spend"),
        F.count_if(before).alias("earlier_days"),
        F.max(F.when(before, F.col("day"))).alias("earlier_last"),
    )
    customers = stored(customers, "buyers")

    came_back = F.col("order_days") - F.col("earlier_days")
    learned = customers.where("earlier_days > 0").groupBy(*_alike(F.col("earlier_days"), F.date_diff(then, "earlier_last")))
    learned = learned.agg(F.count("*").alias("n"), F.count_if(came_back > 0).alias("back"), F.sum(came_back).alias("back_days")).collect()
    n, back, back_days = (sum(row[name] for row in learned) for name in ("n", "back", "back_days"))
    everyone = (back / n, back_days / n) if n else (0.0, 0.0)
    rates = [(r.often, r.ago, *((x + _PRIOR * y) / (r.n + _PRIOR) for x, y in zip((r.back, r.back_days), everyone))) for r in learned]
    rates = customers.sparkSession.createDataFrame(rates, "often int, ago int, returns double, returning_days double")

    per_day = customers.agg(F.sum("spend") / F.sum("order_days")).first()[0] or 0.0
    own_day = (F.col("spend") + per_day) / (F.col("order_days") + 1)
    known = customers.select("*", *_alike(F.col("order_days"), F.date_diff(now, "last"))).join(F.broadcast(rates), ["often", "ago"], "left")
    return known.select(
        "customer_id",
        F.coalesce("returns", F.lit(float(everyone[0]))).alias("return_probability"),
        (F.coalesce("returning_days", F.lit(float(everyone[1]))) * own_day).alias("expected_spend"),
    )
