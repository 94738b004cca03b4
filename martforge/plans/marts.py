"""The sales mart and its flattened dimensions.

``merge_sales`` stacks store and online sales lines into one conformed
20-column set. ``sales_lines`` adds dimension attributes to it, attaching only
the dimensions a caller asks for, so a report never pays for joins it does not
use. ``all_sales`` attaches all of them and shapes the 66-column mart.

Plan shape: the facts are only ever probe sides. Dimensions are flattened
first (product -> subcategory -> category, store -> geography, customer ->
geography) and then looked up with one left join each; every lookup side is
broadcast after a single counting job proves it fits the budget, so the
facts stream through map-side joins without a shuffle. The customer lookup is
applied to the online branch only, before the union: store lines have no
customer, and the customer dimension grows with the data, so if it is ever too
large to broadcast the shuffle carries online lines only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.expressions import (
    customer_name,
    gross_margin_pct,
    gross_profit,
    net_sales,
    quarter_from_label,
    zero_if_null,
)
from martforge.operators.lookups import (
    DEFAULT_BROADCAST_BYTES,
    fits_broadcast,
    lookup,
    plan_lookups,
    side_stats,
    skew_split_lookup,
)
from martforge.operators.relational import append_unknown_member, labelled_counts

# Columns of the conformed sales set, in order, with their types.
CONFORMED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("SaleSource", "string"),
    ("SaleKey", "bigint"),
    ("SalesOrderNumber", "string"),
    ("SalesOrderLineNumber", "int"),
    ("DateKey", "date"),
    ("ChannelKey", "int"),
    ("StoreKey", "bigint"),
    ("ProductKey", "bigint"),
    ("PromotionKey", "bigint"),
    ("CurrencyKey", "bigint"),
    ("CustomerKey", "bigint"),
    ("SalesQuantity", "int"),
    ("SalesAmount", "decimal(19,4)"),
    ("ReturnQuantity", "int"),
    ("ReturnAmount", "decimal(19,4)"),
    ("DiscountQuantity", "int"),
    ("DiscountAmount", "decimal(19,4)"),
    ("TotalCost", "decimal(19,4)"),
    ("UnitCost", "decimal(19,4)"),
    ("UnitPrice", "decimal(19,4)"),
)

STORE_SOURCE = "Store"
ONLINE_SOURCE = "Online"
UNKNOWN_CHANNEL_KEY = -1
# Name given to lines whose channel is unknown, missing or unnamed; online lines share it.
FALLBACK_CHANNEL_NAME = "Online"


def _conform(fact: DataFrame, overrides: Mapping[str, object]) -> DataFrame:
    cols = []
    for name, dtype in CONFORMED_COLUMNS:
        expr = overrides.get(name, F.col(name))
        if expr is None:
            expr = F.lit(None)
        cols.append(expr.cast(dtype).alias(name))
    return fact.select(*cols)


def conform_store_sales(fact_sales: DataFrame) -> DataFrame:
    """Store sales lines in the conformed layout.

    Tagged 'Store'; SalesKey becomes SaleKey; order number, line number and
    customer are NULL; a NULL channel key becomes -1 (unknown keys are kept).
    """
    return _conform(
        fact_sales,
        {
            "SaleSource": F.lit(STORE_SOURCE),
            "SaleKey": F.col("SalesKey"),
            "SalesOrderNumber": None,
            "SalesOrderLineNumber": None,
            "CustomerKey": None,
            "ChannelKey": F.coalesce(F.col("channelKey"), F.lit(UNKNOWN_CHANNEL_KEY)),
        },
    )


def conform_online_sales(fact_online_sales: DataFrame) -> DataFrame:
    """Online sales lines in the conformed layout: tagged 'Online', OnlineSalesKey as SaleKey, channel -1."""
    return _conform(
        fact_online_sales,
        {
            "SaleSource": F.lit(ONLINE_SOURCE),
            "SaleKey": F.col("OnlineSalesKey"),
            "ChannelKey": F.lit(UNKNOWN_CHANNEL_KEY),
        },
    )


def merge_sales(fact_sales: DataFrame, fact_online_sales: DataFrame) -> DataFrame:
    """All store and online lines, stacked; repeats stay repeated. Rows = store rows + online rows."""
    return conform_store_sales(fact_sales).unionByName(conform_online_sales(fact_online_sales))


# ---------------------------------------------------------------- dimensions


def dim_channel_enriched(dim_channel: DataFrame) -> DataFrame:
    """Every channel's key and name, plus an appended (-1, 'Unspecified') member, even if -1 exists."""
    base = dim_channel.select(F.col("ChannelKey").cast("bigint").alias("ChannelKey"), "ChannelName")
    return append_unknown_member(base, {"ChannelKey": UNKNOWN_CHANNEL_KEY, "ChannelName": "Unspecified"})


def _subcategory_side(dim_product_subcategory: DataFrame) -> DataFrame:
    return dim_product_subcategory.select(
        F.col("ProductSubcategoryKey").alias("__subcat"),
        F.col("ProductSubcategoryKey"),
        "ProductSubcategoryName",
        F.col("ProductCategoryKey").alias("__cat"),
    )


def _category_side(dim_product_category: DataFrame) -> DataFrame:
    return dim_product_category.select(
        F.col("ProductCategoryKey").alias("__cat"), "ProductCategoryKey", "ProductCategoryName"
    )


def dim_product_enriched(
    dim_product: DataFrame, dim_product_subcategory: DataFrame, dim_product_category: DataFrame,
    broadcast: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Products with their subcategory and category keys and names.

    The hierarchy keys come from the looked-up rows, so a break at any level
    leaves that level and the ones above it NULL. ``broadcast`` holds decisions
    for the 'subcategory' and 'category' lookups already taken by the caller;
    without it they are measured here.
    """
    product = dim_product.select(
        "ProductKey", "ProductName", "BrandName", "ColorName", "ClassName", "StyleName",
        F.col("Status").alias("ProductStatus"), "UnitCost", "UnitPrice",
        F.col("ProductSubcategoryKey").alias("__subcat"),
    )
    subcat = _subcategory_side(dim_product_subcategory)
    category = _category_side(dim_product_category)
    fits = broadcast if broadcast is not None else plan_lookups({"subcategory": subcat, "category": category})
    with_sub = lookup(product, subcat, "__subcat", broadcast=fits["subcategory"])
    with_cat = lookup(with_sub, category, "__cat", broadcast=fits["category"])
    return with_cat.select(
        "ProductKey", "ProductName", "BrandName", "ColorName", "ClassName", "StyleName", "ProductStatus",
        "UnitCost", "UnitPrice", "ProductSubcategoryKey", "ProductSubcategoryName",
        "ProductCategoryKey", "ProductCategoryName",
    )


def _geography_role(dim_geography: DataFrame, prefix: str) -> DataFrame:
    return dim_geography.select(
        F.col("GeographyKey").alias("__geo"),
        F.col("CityName").alias(f"{prefix}City"),
        F.col("StateProvinceName").alias(f"{prefix}State"),
        F.col("RegionCountryName").alias(f"{prefix}Country"),
        F.col("ContinentName").alias(f"{prefix}Continent"),
    )


def dim_store_enriched(dim_store: DataFrame, dim_geography: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Stores with their geography flattened in; one row per store row.

    ``broadcast`` is the caller's decision for the geography lookup (measured here when None).
    """
    store = dim_store.select(
        "StoreKey", "StoreName", "StoreType",
        F.col("Status").alias("StoreStatus"),
        F.col("OpenDate").alias("StoreOpenDate"),
        F.col("CloseDate").alias("StoreCloseDate"),
        "EmployeeCount", "SellingAreaSize",
        F.col("GeographyKey").alias("__geo"),
    )
    return lookup(store, _geography_role(dim_geography, "Store"), "__geo", broadcast=broadcast).drop("__geo")


def dim_customer_enriched(dim_customer: DataFrame, dim_geography: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Customers with a full name and their geography; one row per customer row, repeats kept.

    ``broadcast`` is the caller's decision for the geography lookup (measured here when None).
    """
    customer = dim_customer.select(
        "CustomerKey",
        customer_name("FirstName", "LastName").alias("CustomerName"),
        "Gender", "BirthDate", "MaritalStatus", "YearlyIncome", "Education", "Occupation",
        "NumberCarsOwned", "TotalChildren", "NumberChildrenAtHome", "HouseOwnerFlag",
        F.col("GeographyKey").alias("__geo"),
    )
    return lookup(customer, _geography_role(dim_geography, "Customer"), "__geo", broadcast=broadcast).drop("__geo")


# ------------------------------------------------------------ sales lines

ATTACHMENTS: tuple[str, ...] = ("date", "channel", "store", "product", "customer", "promotion", "currency")


def _date_side(dim_date: DataFrame) -> DataFrame:
    return dim_date.select(
        F.col("Datekey").alias("__date"),
        "CalendarYear",
        "CalendarQuarterLabel",
        F.col("MonthNumber").alias("CalendarMonth"),
        "CalendarMonthLabel",
        "FiscalYear",
        "FiscalQuarterLabel",
        "IsWorkDay",
        "IsHoliday",
    )


# Nested lookup sides of each flattened attachment, with their join keys.
_NESTED_OF = {"store": ("geography",), "customer": ("geography",), "product": ("subcategory", "category")}


def _nested_sides(tables: Mapping[str, DataFrame], attach: Iterable[str]) -> dict[str, tuple[DataFrame, str]]:
    """Lookup sides used inside the flattened dimensions the attachments need, with their keys."""
    nested: dict[str, tuple[DataFrame, str]] = {}
    attach = set(attach)
    if attach & {"store", "customer"}:
        nested["geography"] = (_geography_role(tables["dim_geography"], "Any"), "__geo")
    if "product" in attach:
        nested["subcategory"] = (_subcategory_side(tables["dim_product_subcategory"]), "__subcat")
        nested["category"] = (_category_side(tables["dim_product_category"]), "__cat")
    return nested


def _base_tables(tables: Mapping[str, DataFrame], attach: Iterable[str]) -> dict[str, DataFrame]:
    """The dimension table each attachment starts from (before any nested lookup)."""
    source = {"date": "dim_date", "channel": "dim_channel", "store": "dim_store", "product": "dim_product",
              "customer": "dim_customer", "promotion": "dim_promotion", "currency": "dim_currency"}
    return {name: tables[source[name]].select(F.lit(1).alias("__one")) for name in attach}


def _lookup_sides(
    tables: Mapping[str, DataFrame], attach: Iterable[str], nested: Mapping[str, bool]
) -> dict[str, DataFrame]:
    """The lookup side of each attachment, flattened with the given nested broadcast decisions."""
    sides: dict[str, DataFrame] = {}
    for name in attach:
        if name == "date":
            sides[name] = _date_side(tables["dim_date"])
        elif name == "channel":
            sides[name] = tables["dim_channel"].select(
                F.col("ChannelKey").alias("__channel"), F.col("ChannelName").alias("__channel_name")
            )
        elif name == "store":
            sides[name] = dim_store_enriched(
                tables["dim_store"], tables["dim_geography"], nested["geography"]
            ).drop("StoreCloseDate")
        elif name == "product":
            sides[name] = dim_product_enriched(
                tables["dim_product"], tables["dim_product_subcategory"], tables["dim_product_category"], nested
            ).select(
                "ProductKey", "ProductName", "BrandName", "ColorName", "ClassName", "StyleName",
                "ProductStatus", "ProductCategoryName", "ProductSubcategoryName",
            )
        elif name == "customer":
            sides[name] = dim_customer_enriched(tables["dim_customer"], tables["dim_geography"], nested["geography"]).select(
                "CustomerKey", "CustomerName", "Gender", "BirthDate", "YearlyIncome", "Education",
                "Occupation", "NumberCarsOwned", "TotalChildren",
                "CustomerCity", "CustomerState", "CustomerCountry", "CustomerContinent",
            )
        elif name == "promotion":
            sides[name] = tables["dim_promotion"].select(
                "PromotionKey", "PromotionName", "PromotionType", "PromotionCategory", "DiscountPercent"
            )
        elif name == "currency":
            sides[name] = tables["dim_currency"].select("CurrencyKey", "CurrencyName")
        else:
            raise ValueError(f"unknown attachment {name!r}; known: {list(ATTACHMENTS)}")
    return sides


def _decide_broadcasts(
    tables: Mapping[str, DataFrame], attach: list[str], max_bytes: int
) -> tuple[dict[str, bool], dict[str, DataFrame], dict[str, bool]]:
    """Flattened lookup sides and every broadcast decision, from one measuring job.

    The job counts each base dimension and each nested side, and finds the
    largest number of nested rows sharing one key; a flattened side has at
    most base rows times those multiplicities, which is the bound checked
    against the budget.
    """
    nested = _nested_sides(tables, attach)
    stats = side_stats({**{n: v for n, v in nested.items()},
                        **{f"base:{n}": (df, None) for n, df in _base_tables(tables, attach).items()}})
    nested_fit = {n: fits_broadcast(df, stats[n][0], max_bytes) for n, (df, _) in nested.items()}
    sides = _lookup_sides(tables, attach, nested_fit)
    outer_fit = {}
    for name, side in sides.items():
        bound = stats[f"base:{name}"][0]
        for sub in _NESTED_OF.get(name, ()):
            bound *= stats[sub][1]
        outer_fit[name] = fits_broadcast(side, bound, max_bytes)
    return nested_fit, sides, outer_fit


def sales_lines(
    tables: Mapping[str, DataFrame],
    attach: Iterable[str] = (),
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    sources: Iterable[str] = (STORE_SOURCE, ONLINE_SOURCE),
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merged sales lines with the attributes of the requested dimensions.

    ``attach`` names dimensions from :data:`ATTACHMENTS`. Each is a left
    lookup: a miss keeps the line with NULL attributes and a duplicated
    dimension key multiplies it. Attribute names are those of the mart
    (CalendarYear, ChannelName, StoreCountry, ProductCategoryName, ...).
    ``sources`` restricts the lines to 'Store' and/or 'Online' sales.
    ``arrange`` may shuffle and sort the lines, and is applied while they are
    narrow: they have their keys, measures and calendar, and the attributes of
    dimensions too large to broadcast. Others are added without moving a line.
    """
    wanted = list(dict.fromkeys(attach))
    if wanted:
        _, sides, broadcast = _decide_broadcasts(tables, wanted, max_broadcast_bytes)
    else:
        sides, broadcast = {}, {}

    # Before they are arranged, lines meet the sides that shuffle them, and the calendar.
    early = [name for name in wanted if arrange is None or name == "date" or not broadcast[name]]
    sources = set(sources)
    branches = []
    if STORE_SOURCE in sources:
        store = conform_store_sales(tables["fact_sales"])
        if "customer" in early:
            types = {f.name: f.dataType for f in sides["customer"].schema.fields}
            store = store.select(
                "*", *[F.lit(None).cast(types[c]).alias(c) for c in sides["customer"].columns if c != "CustomerKey"]
            )
        branches.append(store)
    if ONLINE_SOURCE in sources:
        online = conform_online_sales(tables["fact_online_sales"])
        if "customer" in early:
            if broadcast["customer"]:
                online = lookup(online, sides["customer"], "CustomerKey", broadcast=True)
            else:
                # Too large to broadcast: hot customers go through a broadcast of their own rows.
                online = skew_split_lookup(online, sides["customer"], "CustomerKey", spread_by="SaleKey")
        branches.append(online)
    if not branches:
        raise ValueError("no sales source selected")
    lines = branches[0] if len(branches) == 1 else branches[0].unionByName(branches[1])

    lines = _with_attributes(lines, early, sides, broadcast)
    if arrange is None:
        return lines
    late = [name for name in wanted if name not in early]
    lines = arrange(lines)
    if "customer" in late:
        lines = lookup(lines, sides["customer"], "CustomerKey", broadcast=True)
    return _with_attributes(lines, late, sides, broadcast)


def _with_attributes(
    lines: DataFrame, names: Iterable[str], sides: Mapping[str, DataFrame], broadcast: Mapping[str, bool]
) -> DataFrame:
    """Lines with the attributes of the named dimensions, apart from the customer's."""
    for name in names:
        side = sides[name]
        if name == "date":
            lines = lookup(lines, side, [("DateKey", "__date")], broadcast=broadcast[name], spread_by="SaleKey")
            lines = lines.withColumn("CalendarQuarter", quarter_from_label("CalendarQuarterLabel")).withColumn(
                "FiscalQuarter", quarter_from_label("FiscalQuarterLabel")
            )
        elif name == "channel":
            lines = lookup(lines, side, [("ChannelKey", "__channel")], broadcast=broadcast[name], spread_by="SaleKey")
            lines = lines.withColumn(
                "ChannelName", F.coalesce(F.col("__channel_name"), F.lit(FALLBACK_CHANNEL_NAME))
            ).drop("__channel_name")
        elif name == "store":
            lines = lookup(lines, side, "StoreKey", broadcast=broadcast[name], spread_by="SaleKey")
        elif name == "product":
            lines = lookup(lines, side, "ProductKey", broadcast=broadcast[name], spread_by="SaleKey")
        elif name in ("promotion", "currency"):
            key = "PromotionKey" if name == "promotion" else "CurrencyKey"
            lines = lookup(lines, side, key, broadcast=broadcast[name], spread_by="SaleKey")
    return lines


# Columns of the sales mart, in order.
ALL_SALES_COLUMNS: tuple[str, ...] = (
    "SaleSource", "SaleKey", "SalesOrderNumber", "SalesOrderLineNumber",
    "DateKey", "CalendarYear", "CalendarQuarter", "CalendarQuarterLabel", "CalendarMonth",
    "CalendarMonthLabel", "FiscalYear", "FiscalQuarter",
    "ChannelKey", "ChannelName",
    "StoreKey", "StoreName", "StoreType", "StoreStatus", "StoreOpenDate", "EmployeeCount", "SellingAreaSize",
    "StoreCity", "StoreState", "StoreCountry", "StoreContinent",
    "ProductKey", "ProductName", "BrandName", "ColorName", "ClassName", "StyleName", "ProductStatus",
    "ProductCategoryName", "ProductSubcategoryName",
    "CustomerKey", "CustomerName", "Gender", "BirthDate", "YearlyIncome", "Education", "Occupation",
    "NumberCarsOwned", "TotalChildren",
    "CustomerCity", "CustomerState", "CustomerCountry", "CustomerContinent",
    "PromotionKey", "PromotionName", "PromotionType", "PromotionCategory", "DiscountPercent",
    "CurrencyKey", "CurrencyName",
    "SalesQuantity", "SalesAmount", "ReturnQuantity", "ReturnAmount", "DiscountQuantity", "DiscountAmount",
    "TotalCost", "UnitCost", "UnitPrice",
    "GrossProfit", "GrossMarginPct", "NetSalesAmount",
)


def all_sales(tables: Mapping[str, DataFrame], max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
              arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The 66-column sales mart: every sales line with all dimension attributes and derived measures.

    Returned and discount amounts are zero-filled (their quantities stay
    NULL); GrossProfit is amount less cost, GrossMarginPct the line margin to
    2 places (NULL unless the amount is positive) and NetSalesAmount the
    amount less returns. ``arrange`` shuffles the lines while they are narrow,
    as in :func:`sales_lines`.
    """
    lines = sales_lines(tables, ATTACHMENTS, max_broadcast_bytes, arrange=arrange)
    derived = {
        "ReturnAmount": zero_if_null("ReturnAmount").cast("decimal(19,4)"),
        "DiscountAmount": zero_if_null("DiscountAmount").cast("decimal(19,4)"),
        "GrossProfit": gross_profit("SalesAmount", "TotalCost"),
        "GrossMarginPct": gross_margin_pct("SalesAmount", "TotalCost"),
        "NetSalesAmount": net_sales("SalesAmount", "ReturnAmount"),
    }
    return lines.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in ALL_SALES_COLUMNS])


# ---------------------------------------------------------------- checks of the build


def mart_source_split(sales: DataFrame) -> DataFrame:
    """Total lines and lines per source; a source without lines gives NULL, not 0."""
    return sales.agg(
        F.count(F.lit(1)).cast("bigint").alias("TotalRows"),
        F.sum(F.when(F.col("SaleSource") == STORE_SOURCE, 1)).cast("bigint").alias("StoreRows"),
        F.sum(F.when(F.col("SaleSource") == ONLINE_SOURCE, 1)).cast("bigint").alias("OnlineRows"),
    )


def mart_row_counts(product_enriched: DataFrame, store_enriched: DataFrame, customer_enriched: DataFrame) -> DataFrame:
    """Row counts of the product, store and customer marts."""
    return labelled_counts(
        {
            "DimProductEnriched": product_enriched,
            "DimStoreEnriched": store_enriched,
            "DimCustomerEnriched": customer_enriched,
        }
    )


# ------------------------------------------------------- single dimension joins
# Each adds one dimension's mart attributes to sales lines with a left lookup
# whose side is broadcast only after its size is measured.


def join_date(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Calendar and fiscal attributes by date key; quarters read from their labels."""
    joined = lookup(sales, _date_side(dim_date), [("DateKey", "__date")])
    return joined.withColumn("CalendarQuarter", quarter_from_label("CalendarQuarterLabel")).withColumn(
        "FiscalQuarter", quarter_from_label("FiscalQuarterLabel")
    )


def join_channel(sales: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """ChannelName by channel key; a miss or a NULL name becomes 'Online'."""
    side = dim_channel.select(F.col("ChannelKey").alias("__channel"), F.col("ChannelName").alias("__channel_name"))
    joined = lookup(sales, side, [("ChannelKey", "__channel")])
    return joined.withColumn(
        "ChannelName", F.coalesce(F.col("__channel_name"), F.lit(FALLBACK_CHANNEL_NAME))
    ).drop("__channel_name")


def join_store_geography(sales: DataFrame, dim_store: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Store attributes and the store's geography (two hops, flattened first)."""
    return lookup(sales, dim_store_enriched(dim_store, dim_geography).drop("StoreCloseDate"), "StoreKey")


def join_product_hierarchy(sales: DataFrame, dim_product: DataFrame, dim_product_subcategory: DataFrame,
                           dim_product_category: DataFrame) -> DataFrame:
    """Product attributes with subcategory and category names (three hops, flattened first)."""
    side = dim_product_enriched(dim_product, dim_product_subcategory, dim_product_category).select(
        "ProductKey", "ProductName", "BrandName", "ColorName", "ClassName", "StyleName",
        "ProductStatus", "ProductCategoryName", "ProductSubcategoryName",
    )
    return lookup(sales, side, "ProductKey")


def join_customer_geography(sales: DataFrame, dim_customer: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Customer attributes and the customer's geography; lines without a customer get NULLs."""
    side = dim_customer_enriched(dim_customer, dim_geography).drop(
        "MaritalStatus", "NumberChildrenAtHome", "HouseOwnerFlag"
    )
    return lookup(sales, side, "CustomerKey", spread_by="SaleKey")


def join_promotion(sales: DataFrame, dim_promotion: DataFrame) -> DataFrame:
    """Promotion name, type, category and percent; validity dates are not applied."""
    side = dim_promotion.select("PromotionKey", "PromotionName", "PromotionType", "PromotionCategory", "DiscountPercent")
    return lookup(sales, side, "PromotionKey")


def join_currency(sales: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Currency name; amounts are not converted."""
    return lookup(sales, dim_currency.select("CurrencyKey", "CurrencyName"), "CurrencyKey")
