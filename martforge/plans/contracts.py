"""Declared table contracts: columns, types, required columns and defaults.

Parquet tables enforce no keys or NOT NULL rules, so the declarations become
jobs: ``conform_schema`` gives raw extracts their declared columns and types,
``apply_defaults`` supplies declared defaults, and the checks in
:mod:`martforge.plans.quality` report NULLs in required columns and key
violations.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT = "ETLLoadID INT, LoadDate TIMESTAMP_NTZ, UpdateDate TIMESTAMP_NTZ"

# Declared layout of the warehouse's business tables, as Spark DDL; NOT NULL marks required columns.
TABLE_CONTRACTS: dict[str, str] = {
    "fact_sales": (
        "SalesKey BIGINT NOT NULL, DateKey DATE NOT NULL, channelKey BIGINT NOT NULL, StoreKey BIGINT NOT NULL, "
        "ProductKey BIGINT NOT NULL, PromotionKey BIGINT NOT NULL, CurrencyKey BIGINT NOT NULL, "
        "UnitCost DECIMAL(19,4) NOT NULL, UnitPrice DECIMAL(19,4) NOT NULL, SalesQuantity INT NOT NULL, "
        "ReturnQuantity INT NOT NULL, ReturnAmount DECIMAL(19,4), DiscountQuantity INT, DiscountAmount DECIMAL(19,4), "
        f"TotalCost DECIMAL(19,4) NOT NULL, SalesAmount DECIMAL(19,4) NOT NULL, {AUDIT}"
    ),
    "fact_online_sales": (
        "OnlineSalesKey BIGINT NOT NULL, DateKey DATE NOT NULL, StoreKey BIGINT NOT NULL, ProductKey BIGINT NOT NULL, "
        "PromotionKey BIGINT NOT NULL, CurrencyKey BIGINT NOT NULL, CustomerKey BIGINT NOT NULL, "
        "SalesOrderNumber STRING NOT NULL, SalesOrderLineNumber INT, SalesQuantity INT NOT NULL, "
        "SalesAmount DECIMAL(19,4) NOT NULL, ReturnQuantity INT NOT NULL, ReturnAmount DECIMAL(19,4), "
        "DiscountQuantity INT, DiscountAmount DECIMAL(19,4), TotalCost DECIMAL(19,4) NOT NULL, "
        f"UnitCost DECIMAL(19,4), UnitPrice DECIMAL(19,4), {AUDIT}"
    ),
    "dim_date": (
        "Datekey DATE NOT NULL, FullDateLabel STRING NOT NULL, DateDescription STRING NOT NULL, "
        "CalendarYear INT NOT NULL, CalendarYearLabel STRING NOT NULL, CalendarHalfYear INT NOT NULL, "
        "CalendarHalfYearLabel STRING NOT NULL, CalendarQuarter INT NOT NULL, CalendarQuarterLabel STRING, "
        "CalendarMonth INT NOT NULL, CalendarMonthLabel STRING NOT NULL, MonthNumber INT, CalendarWeek INT NOT NULL, "
        "CalendarWeekLabel STRING NOT NULL, CalendarDayOfWeek INT NOT NULL, CalendarDayOfWeekLabel STRING NOT NULL, "
        "FiscalYear INT NOT NULL, FiscalYearLabel STRING NOT NULL, FiscalHalfYear INT NOT NULL, "
        "FiscalHalfYearLabel STRING NOT NULL, FiscalQuarter INT NOT NULL, FiscalQuarterLabel STRING NOT NULL, "
        "FiscalMonth INT NOT NULL, FiscalMonthLabel STRING NOT NULL, IsWorkDay STRING NOT NULL, "
        "IsHoliday INT NOT NULL, HolidayName STRING NOT NULL, EuropeSeason STRING, NorthAmericaSeason STRING, "
        "AsiaSeason STRING"
    ),
    "dim_channel": (
        f"ChannelKey BIGINT NOT NULL, ChannelLabel STRING NOT NULL, ChannelName STRING, ChannelDescription STRING, {AUDIT}"
    ),
    "dim_store": (
        "StoreKey BIGINT NOT NULL, GeographyKey BIGINT NOT NULL, StoreManager INT, StoreType STRING, "
        "StoreName STRING NOT NULL, StoreDescription STRING NOT NULL, Status STRING NOT NULL, "
        "OpenDate TIMESTAMP_NTZ NOT NULL, CloseDate TIMESTAMP_NTZ, EntityKey BIGINT, ZipCode STRING, "
        "ZipCodeExtension STRING, StorePhone STRING, StoreFax STRING, AddressLine1 STRING, AddressLine2 STRING, "
        "CloseReason STRING, EmployeeCount INT, SellingAreaSize DOUBLE, LastRemodelDate TIMESTAMP_NTZ, "
        f"GeoLocation STRING, Geometry STRING, {AUDIT}"
    ),
    "dim_geography": (
        "GeographyKey BIGINT NOT NULL, GeographyType STRING NOT NULL, ContinentName STRING NOT NULL, "
        f"CityName STRING, StateProvinceName STRING, RegionCountryName STRING, Geometry STRING, {AUDIT}"
    ),
    "dim_product": (
        "ProductKey BIGINT NOT NULL, ProductLabel STRING, ProductName STRING, ProductDescription STRING, "
        "ProductSubcategoryKey BIGINT, Manufacturer STRING, BrandName STRING, ClassID STRING, ClassName STRING, "
        "StyleID STRING, StyleName STRING, ColorID STRING, ColorName STRING NOT NULL, Size STRING, SizeRange STRING, "
        "SizeUnitMeasureID STRING, Weight DOUBLE, WeightUnitMeasureID STRING, UnitOfMeasureID STRING, "
        "UnitOfMeasureName STRING, StockTypeID STRING, StockTypeName STRING, UnitCost DECIMAL(19,4), "
        "UnitPrice DECIMAL(19,4), AvailableForSaleDate TIMESTAMP_NTZ, StopSaleDate TIMESTAMP_NTZ, Status STRING, "
        f"ImageURL STRING, ProductURL STRING, {AUDIT}"
    ),
    "dim_product_subcategory": (
        "ProductSubcategoryKey BIGINT NOT NULL, ProductSubcategoryLabel STRING, ProductSubcategoryName STRING NOT NULL, "
        f"ProductSubcategoryDescription STRING, ProductCategoryKey BIGINT, {AUDIT}"
    ),
    "dim_product_category": (
        "ProductCategoryKey BIGINT NOT NULL, ProductCategoryLabel STRING, ProductCategoryName STRING NOT NULL, "
        f"ProductCategoryDescription STRING NOT NULL, {AUDIT}"
    ),
    "dim_customer": (
        "CustomerKey BIGINT NOT NULL, GeographyKey BIGINT NOT NULL, CustomerLabel STRING NOT NULL, Title STRING, "
        "FirstName STRING, MiddleName STRING, LastName STRING, NameStyle BOOLEAN, BirthDate DATE, "
        "MaritalStatus STRING, Suffix STRING, Gender STRING, EmailAddress STRING, YearlyIncome DECIMAL(19,4), "
        "TotalChildren SMALLINT, NumberChildrenAtHome SMALLINT, Education STRING, Occupation STRING, "
        "HouseOwnerFlag STRING, NumberCarsOwned SMALLINT, AddressLine1 STRING, AddressLine2 STRING, Phone STRING, "
        f"DateFirstPurchase DATE, CustomerType STRING, CompanyName STRING, {AUDIT}"
    ),
    "dim_promotion": (
        "PromotionKey BIGINT NOT NULL, PromotionLabel STRING, PromotionName STRING, PromotionDescription STRING, "
        "DiscountPercent DOUBLE, PromotionType STRING, PromotionCategory STRING, StartDate TIMESTAMP_NTZ NOT NULL, "
        f"EndDate TIMESTAMP_NTZ, MinQuantity INT, MaxQuantity INT, {AUDIT}"
    ),
    "dim_currency": (
        "CurrencyKey BIGINT NOT NULL, CurrencyLabel STRING NOT NULL, CurrencyName STRING NOT NULL, "
        f"CurrencyDescription STRING NOT NULL, {AUDIT}"
    ),
    "dim_account": (
        "AccountKey BIGINT NOT NULL, ParentAccountKey BIGINT, AccountLabel STRING, AccountName STRING, "
        "AccountDescription STRING, AccountType STRING, Operator STRING, CustomMembers STRING, ValueType STRING, "
        f"CustomMemberOptions STRING, {AUDIT}"
    ),
    "dim_entity": (
        "EntityKey BIGINT NOT NULL, EntityLabel STRING, ParentEntityKey BIGINT, ParentEntityLabel STRING, "
        "EntityName STRING, EntityDescription STRING, EntityType STRING, StartDate TIMESTAMP_NTZ, "
        f"EndDate TIMESTAMP_NTZ, Status STRING, {AUDIT}"
    ),
    "dim_outage": (
        "OutageKey BIGINT NOT NULL, OutageLabel STRING NOT NULL, OutageName STRING NOT NULL, "
        "OutageDescription STRING NOT NULL, OutageType STRING NOT NULL, OutageTypeDescription STRING NOT NULL, "
        f"OutageSubType STRING NOT NULL, OutageSubTypeDescription STRING NOT NULL, {AUDIT}"
    ),
    "dim_scenario": (
        f"ScenarioKey BIGINT NOT NULL, ScenarioLabel STRING NOT NULL, ScenarioName STRING, ScenarioDescription STRING, {AUDIT}"
    ),
    "dim_employee": (
        "EmployeeKey BIGINT NOT NULL, ParentEmployeeKey BIGINT, FirstName STRING NOT NULL, LastName STRING NOT NULL, "
        "MiddleName STRING, Title STRING, HireDate DATE, BirthDate DATE, EmailAddress STRING, Phone STRING, "
        "MaritalStatus STRING, EmergencyContactName STRING, EmergencyContactPhone STRING, SalariedFlag BOOLEAN, "
        "Gender STRING, PayFrequency SMALLINT, BaseRate DECIMAL(19,4), VacationHours SMALLINT, "
        "CurrentFlag BOOLEAN NOT NULL, SalesPersonFlag BOOLEAN NOT NULL, DepartmentName STRING, StartDate DATE, "
        f"EndDate DATE, Status STRING, {AUDIT}"
    ),
    "dim_sales_territory": (
        "SalesTerritoryKey BIGINT NOT NULL, GeographyKey BIGINT NOT NULL, SalesTerritoryLabel STRING, "
        "SalesTerritoryName STRING NOT NULL, SalesTerritoryRegion STRING NOT NULL, "
        "SalesTerritoryCountry STRING NOT NULL, SalesTerritoryGroup STRING, SalesTerritoryLevel STRING, "
        f"SalesTerritoryManager INT, StartDate TIMESTAMP_NTZ, EndDate TIMESTAMP_NTZ, Status STRING, {AUDIT}"
    ),
    "fact_exchange_rate": (
        "ExchangeRateKey BIGINT NOT NULL, CurrencyKey BIGINT NOT NULL, DateKey DATE NOT NULL, "
        f"AverageRate DOUBLE NOT NULL, EndOfDayRate DOUBLE NOT NULL, {AUDIT}"
    ),
    "fact_strategy_plan": (
        "StrategyPlanKey BIGINT NOT NULL, Datekey DATE NOT NULL, EntityKey BIGINT NOT NULL, ScenarioKey BIGINT NOT NULL, "
        "AccountKey BIGINT NOT NULL, CurrencyKey BIGINT NOT NULL, ProductCategoryKey BIGINT, "
        f"Amount DECIMAL(19,4) NOT NULL, {AUDIT}"
    ),
    "dim_machine": (
        "MachineKey BIGINT NOT NULL, MachineLabel STRING, StoreKey BIGINT NOT NULL, MachineType STRING NOT NULL, "
        "MachineName STRING NOT NULL, MachineDescription STRING NOT NULL, VendorName STRING NOT NULL, "
        "MachineOS STRING NOT NULL, MachineSource STRING NOT NULL, MachineHardware STRING, "
        "MachineSoftware STRING NOT NULL, Status STRING NOT NULL, ServiceStartDate TIMESTAMP_NTZ NOT NULL, "
        f"DecommissionDate TIMESTAMP_NTZ, LastModifiedDate TIMESTAMP_NTZ, {AUDIT}"
    ),
    "fact_it_machine": (
        "ITMachinekey BIGINT NOT NULL, MachineKey BIGINT NOT NULL, Datekey DATE NOT NULL, "
        f"CostAmount DECIMAL(19,4), CostType STRING NOT NULL, {AUDIT}"
    ),
    "fact_it_sla": (
        "ITSLAkey BIGINT NOT NULL, DateKey DATE NOT NULL, StoreKey BIGINT NOT NULL, MachineKey BIGINT NOT NULL, "
        "OutageKey BIGINT NOT NULL, OutageStartTime TIMESTAMP_NTZ NOT NULL, OutageEndTime TIMESTAMP_NTZ NOT NULL, "
        f"DownTime INT NOT NULL, {AUDIT}"
    ),
    "fact_inventory": (
        "InventoryKey BIGINT NOT NULL, DateKey DATE NOT NULL, StoreKey BIGINT NOT NULL, ProductKey BIGINT NOT NULL, "
        "CurrencyKey BIGINT NOT NULL, OnHandQuantity INT NOT NULL, OnOrderQuantity INT NOT NULL, "
        "SafetyStockQuantity INT, UnitCost DECIMAL(19,4) NOT NULL, DaysInStock INT, MinDayInStock INT, "
        f"MaxDayInStock INT, Aging INT, {AUDIT}"
    ),
    "fact_sales_quota": (
        "SalesQuotaKey BIGINT NOT NULL, ChannelKey BIGINT NOT NULL, StoreKey BIGINT NOT NULL, "
        "ProductKey BIGINT NOT NULL, DateKey DATE NOT NULL, CurrencyKey BIGINT NOT NULL, ScenarioKey BIGINT NOT NULL, "
        "SalesQuantityQuota DECIMAL(19,4) NOT NULL, SalesAmountQuota DECIMAL(19,4) NOT NULL, "
        f"GrossMarginQuota DECIMAL(19,4) NOT NULL, {AUDIT}"
    ),
}

# Declared column defaults, per table: used when an incoming extract lacks the column.
TABLE_DEFAULTS: dict[str, dict[str, Any]] = {"dim_entity": {"Status": "Current"}}


def contract_schema(name: str) -> T.StructType:
    """The declared schema of table ``name`` (needs an active Spark session to parse)."""
    return T.StructType.fromDDL(TABLE_CONTRACTS[name])


def required_columns(name: str) -> list[str]:
    """Columns the contract of ``name`` declares NOT NULL, in declared order."""
    return [f.name for f in contract_schema(name).fields if not f.nullable]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """The empty table of the declared schema (all columns nullable, as stored tables are)."""
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in contract_schema(name).fields])
    return spark.createDataFrame([], schema)


def _exact_cast(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """``try_cast`` that gives NULL wherever a value would change."""
    cast = c.try_cast(target)
    if isinstance(target, T.StringType):
        return cast
    if not isinstance(source, T.StringType):
        return F.when(cast.try_cast(source) == c, cast)
    if isinstance(target, T.DecimalType):
        # Digits behind the point, without closing zeros; a number with an exponent is compared as a wide one.
        digits = F.length(F.regexp_extract(c, r"[.]([0-9]*?)0*\s*$", 1))
        exact = F.when(c.rlike("[eE]"), c.try_cast("decimal(38,18)") == cast).otherwise(digits <= target.scale)
        return F.when(exact, cast)
    if isinstance(target, T.DateType):
        return F.when(c.rlike(r"^\s*[0-9]+-[0-9]{1,2}-[0-9]{1,2}\s*$"), cast)
    if isinstance(target, (T.TimestampType, T.TimestampNTZType)):
        return F.when(c.rlike(r"^\s*[0-9]+-[0-9]{1,2}-[0-9]{1,2}"), cast)
    return cast


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the columns and types of ``schema``, in its order.

    Columns are matched by name in any letter case. A declared column that is
    absent becomes NULL, extra columns are dropped, and a value that does not
    convert exactly to its declared type becomes NULL ('3.5' is no integer).
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for target in schema.fields:
        src = present.get(target.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(target.dataType).alias(target.name))
        elif src.dataType == target.dataType:
            cols.append(F.col(f"`{src.name}`").alias(target.name))
        else:
            cols.append(_exact_cast(F.col(f"`{src.name}`"), src.dataType, target.dataType).alias(target.name))
    return df.select(*cols)


def apply_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Add each defaulted column that ``df`` lacks, filled with its default; present columns, NULLs included, stay."""
    present = {c.lower() for c in df.columns}
    out = df
    for name, value in defaults.items():
        if name.lower() not in present:
            out = out.withColumn(name, F.lit(value))
    return out
