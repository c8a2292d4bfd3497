"""Pizza menu, recipes and ingredients.

Labels and ingredient lists of an ordered pizza depend only on its pizza id and
its exclusions and extras lists, so they are computed once per distinct
(pizza_id, exclusions, extras) combination and joined back to the order rows.
The combinations are found with a partial aggregate; list items are exploded,
joined to the toppings and regrouped per combination, so every group holds
only the items of one list. Adaptive execution turns the join back into a
broadcast when the combination table turns out small, and splits a heavily
repeated combination (say, plain pizzas) when it does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.shape import conform
from tablecraft.functions.text import split_items
from tablecraft.operators.joins import bounded_broadcast
from tablecraft.plans._io import load
from tablecraft.plans.delivery import clean_customer_orders, clean_runner_orders
from tablecraft.sources.sinks import write_table

COMBO = ["pizza_id", "exclusions", "extras"]
MAX_MENU_ROWS = 100_000
MAX_TOPPINGS = 100_000
NEW_PIZZA_NAME = "Supreme"


def _toppings(pizza_toppings: DataFrame) -> DataFrame:
    return bounded_broadcast(pizza_toppings.select("topping_id", "topping_name"), MAX_TOPPINGS)


def _item_id(item: Column) -> Column:
    return item.try_cast("bigint")


def _combo_join(left: DataFrame, right: DataFrame, how: str, also: Column | None = None) -> DataFrame:
    """Join on the (pizza_id, exclusions, extras) combination, NULL matching NULL.

    The sides are aliased ``l`` and ``r``; both usually derive from the same
    order rows, so columns are referred to through the aliases.
    """
    cond = None
    for c in COMBO:
        eq = F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
        cond = eq if cond is None else cond & eq
    if also is not None:
        cond = cond & also
    return left.alias("l").join(right.alias("r"), cond, how)


def _join_back(rows: DataFrame, per_combo: DataFrame, value: str) -> DataFrame:
    """Attach a per-combination value to every order row of that combination."""
    return _combo_join(rows, per_combo, "inner").select(F.col("l.order_id"), F.col("l.pizza_id"), F.col(f"r.{value}"))


def add_pizza(pizza_menu: DataFrame, pizza_toppings: DataFrame, name: str = NEW_PIZZA_NAME) -> DataFrame:
    """The menu plus a new pizza with every topping, its recipe ids in ascending order.

    The new id is one more than the largest existing id. Both facts come from
    one aggregate over the union of the two tables; the recipe is one row and so
    holds every distinct topping id.
    """
    ids = pizza_menu.select(F.col("pizza_id"), F.lit(None).cast("bigint").alias("topping_id")).unionByName(
        pizza_toppings.select(F.lit(None).cast("bigint").alias("pizza_id"), F.col("topping_id"))
    )
    recipe = F.array_join(F.transform(F.array_sort(F.collect_set("topping_id")), lambda t: t.cast("string")), ",")
    new_row = ids.agg((F.max("pizza_id") + 1).alias("pizza_id"), recipe.alias("toppings")).withColumn(
        "pizza_name", F.lit(name)
    )
    out = pizza_menu.select("pizza_id", "pizza_name", "toppings").unionByName(new_row)
    return conform(out, "pizza_id bigint, pizza_name string, toppings string")


def ingredient_names(pizza_menu: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Each pizza's standard ingredients by name: distinct, sorted, joined by ', '."""
    items = pizza_menu.select("pizza_id", F.explode(split_items(F.col("toppings"))).alias("item"))
    named = items.join(_toppings(pizza_toppings), _item_id(items["item"]) == F.col("topping_id"), "inner")
    names = named.groupBy("pizza_id").agg(
        F.array_join(F.array_sort(F.collect_set("topping_name")), ", ").alias("ingredients")
    )
    out = pizza_menu.select("pizza_id", "pizza_name").join(names, "pizza_id", "left").fillna({"ingredients": ""})
    return conform(out, "pizza_id bigint, pizza_name string, ingredients string")


def _combos(orders: DataFrame, pizza_menu: DataFrame) -> DataFrame:
    menu = bounded_broadcast(pizza_menu.select("pizza_id", "pizza_name", "toppings"), MAX_MENU_ROWS)
    return orders.select(*COMBO).distinct().join(menu, "pizza_id", "inner")


def _list_names(combos: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per combination and pizza name: the topping names of its exclusions and of its extras.

    Names are in list order with repeats. Both lists of a combination are
    exploded from one array (outer, so a combination without items keeps a
    row), matched to the toppings by a left join and regrouped; ids missing
    from the toppings are skipped. Each combination is one group, built from
    its own items only.
    """

    def tagged(column: str) -> Column:
        items = F.coalesce(split_items(F.col(column)), F.array().cast("array<string>"))
        return F.transform(items, lambda item, pos: F.struct(F.lit(column).alias("list"), pos.alias("pos"), item.alias("item")))

    both = combos.select(*COMBO, "pizza_name", F.explode_outer(F.concat(tagged("exclusions"), tagged("extras"))).alias("e"))
    named = both.join(toppings, _item_id(F.col("e.item")) == toppings["topping_id"], "left")

    def joined(column: str) -> Column:
        wanted = (F.col("e.list") == column) & F.col("topping_name").isNotNull()
        entries = F.array_sort(F.collect_list(F.when(wanted, F.struct(F.col("e.pos").alias("pos"), "topping_name"))))
        return F.array_join(F.transform(entries, lambda e: e["topping_name"]), ", ")

    return named.groupBy(*COMBO, "pizza_name").agg(
        joined("exclusions").alias("excl_names"), joined("extras").alias("extra_names")
    )


def line_labels(orders: DataFrame, pizza_menu: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """A readable label per ordered pizza: name, then ' - Exclude ...' and ' - Extra ...' when set."""
    names = _list_names(_combos(orders, pizza_menu), _toppings(pizza_toppings))
    label = F.concat(
        F.col("pizza_name"),
        F.when(F.col("exclusions").isNotNull(), F.concat(F.lit(" - Exclude "), F.col("excl_names"))).otherwise(F.lit("")),
        F.when(F.col("extras").isNotNull(), F.concat(F.lit(" - Extra "), F.col("extra_names"))).otherwise(F.lit("")),
    )
    per_combo = names.select(*COMBO, label.alias("label"))
    return conform(_join_back(orders, per_combo, "label"), "order_id bigint, pizza_id bigint, label string")


def _ids(raw: Column) -> Column:
    """A comma list as an array of topping ids, items trimmed; items that are not numbers are dropped.

    Splitting the trimmed text at commas with the spaces around them, casting
    the array and compacting it uses compiled expressions only.
    """
    items = F.split(F.trim(raw), " *, *")
    return F.array_compact(items.try_cast("array<bigint>"))


def _quantities(combos: DataFrame, carry: tuple[str, ...] = (), outer: bool = False) -> DataFrame:
    """Per combination and topping id: 1 if in the recipe and not excluded, plus its count in extras.

    The recipe, exclusion and extra id arrays are parsed once per combination,
    the candidate ids (recipe and extras) exploded, and each quantity computed
    from the arrays with compiled array functions: no join or regrouping is
    needed for the arithmetic. With ``outer`` a combination without any
    candidate topping keeps one row with NULLs.
    """
    empty = F.array().cast("array<bigint>")
    parsed = combos.select(
        *COMBO,
        *carry,
        F.array_distinct(_ids(F.col("toppings"))).alias("_recipe"),
        F.coalesce(_ids(F.col("exclusions")), empty).alias("_excluded"),
        F.coalesce(_ids(F.col("extras")), empty).alias("_extras"),
    )
    explode = F.explode_outer if outer else F.explode
    candidates = F.array_distinct(F.concat(F.col("_recipe"), F.col("_extras")))
    per_topping = parsed.select("*", explode(candidates).alias("topping_id"))
    t, extras = F.col("topping_id"), F.col("_extras")
    kept = F.when(F.array_contains("_recipe", t) & ~F.array_contains("_excluded", t), 1).otherwise(0)
    times_extra = F.size(extras) - F.size(F.array_remove(extras, t))
    quantity = F.when(t.isNotNull(), kept + times_extra).cast("long")
    return per_topping.select(*COMBO, *carry, "topping_id", quantity.alias("quantity"))


def ingredient_lists(orders: DataFrame, pizza_menu: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Per ordered pizza: 'Name: ' and its ingredients sorted by name, '2x' marking doubles.

    Quantities per combination come from array functions; toppings are matched
    by a left join and each combination is regrouped once (a combination with
    no ingredient keeps its row and gets 'Name: '), then joined back to the
    order rows.
    """
    per_topping = _quantities(_combos(orders, pizza_menu), carry=("pizza_name",), outer=True)
    named = per_topping.join(_toppings(pizza_toppings), "topping_id", "left")
    used = (F.col("quantity") > 0) & F.col("topping_name").isNotNull()
    entries = F.array_sort(F.collect_list(F.when(used, F.struct("topping_name", "quantity"))))
    as_text = F.transform(
        entries,
        lambda e: F.when(e["quantity"] >= 2, F.concat(e["quantity"].cast("string"), F.lit("x"), e["topping_name"]))
        .otherwise(e["topping_name"]),
    )
    lists = named.groupBy(*COMBO, "pizza_name").agg(F.array_join(as_text, ", ").alias("items"))
    per_combo = lists.select(*COMBO, F.concat(F.col("pizza_name"), F.lit(": "), F.col("items")).alias("ingredients"))
    return conform(_join_back(orders, per_combo, "ingredients"), "order_id bigint, pizza_id bigint, ingredients string")


def ingredient_usage(
    orders: DataFrame, runner_orders: DataFrame, pizza_menu: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Total quantity of each ingredient over delivered pizzas, most used first."""
    delivered = orders.join(runner_orders.filter(F.col("cancellation").isNull()).select("order_id"), "order_id", "left_semi")
    counts = delivered.groupBy(*COMBO).agg(F.count(F.lit(1)).alias("n"))
    menu = bounded_broadcast(pizza_menu.select("pizza_id", "toppings"), MAX_MENU_ROWS)
    combos = counts.join(menu, "pizza_id", "inner")
    per_combo = _quantities(combos, carry=("n",))
    weighted = per_combo.select("topping_id", (F.col("quantity") * F.col("n")).alias("quantity"))
    totals = weighted.join(_toppings(pizza_toppings), "topping_id", "inner").groupBy("topping_name").agg(
        F.sum("quantity").alias("quantity")
    )
    out = totals.filter(F.col("quantity") > 0).orderBy(F.col("quantity").desc())
    return conform(out, "topping_name string, quantity bigint")


# Jobs -----------------------------------------------------------------------


def add_pizza_product_job(spark: SparkSession, root: str, name: str = NEW_PIZZA_NAME, out: str | None = None) -> DataFrame:
    """Store the pizza menu extended with a pizza of every topping."""
    return write_table(add_pizza(*load(spark, root, "pizza_menu", "pizza_toppings"), name=name), "pizza_menu", out)


def ingredient_names_job(spark: SparkSession, root: str) -> DataFrame:
    return ingredient_names(*load(spark, root, "pizza_menu", "pizza_toppings"))


def _orders_fixed(spark, root) -> DataFrame:
    return clean_customer_orders(*load(spark, root, "customer_orders"), blank_exclusions_as_none=True)


def line_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return line_labels(_orders_fixed(spark, root), *load(spark, root, "pizza_menu", "pizza_toppings"))


def ingredient_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return ingredient_lists(_orders_fixed(spark, root), *load(spark, root, "pizza_menu", "pizza_toppings"))


def ingredient_usage_job(spark: SparkSession, root: str) -> DataFrame:
    runs = clean_runner_orders(*load(spark, root, "runner_orders"), duration_rule="leading_number")
    return ingredient_usage(_orders_fixed(spark, root), runs, *load(spark, root, "pizza_menu", "pizza_toppings"))
