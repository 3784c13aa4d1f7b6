"""PII registry: classify catalogue columns and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.loaders import union_all

# Column-name rules: column, class id, class name, PII type, sensitivity,
# GDPR category, special category, consent required.
PII_RULES = [
    ("ssn_last_4", 5, "PII_SSN", "SSN", "CRITICAL", "SPECIAL_CATEGORY", True, True),
    ("email", 6, "PII_EMAIL", "EMAIL", "HIGH", "PERSONAL_DATA", False, True),
    ("customer_email", 6, "PII_EMAIL", "EMAIL", "HIGH", "PERSONAL_DATA", False, True),
    ("user_email", 6, "PII_EMAIL", "EMAIL", "HIGH", "PERSONAL_DATA", False, True),
    ("phone", 7, "PII_PHONE", "PHONE", "HIGH", "PERSONAL_DATA", False, True),
    ("address", 8, "PII_ADDRESS", "ADDRESS", "HIGH", "PERSONAL_DATA", False, True),
    ("first_name", 9, "PII_NAME", "NAME", "HIGH", "PERSONAL_DATA", False, True),
    ("last_name", 9, "PII_NAME", "NAME", "HIGH", "PERSONAL_DATA", False, True),
    ("full_name", 9, "PII_NAME", "NAME", "HIGH", "PERSONAL_DATA", False, True),
    ("customer_name", 9, "PII_NAME", "NAME", "HIGH", "PERSONAL_DATA", False, True),
    ("date_of_birth", 5, "PII_SSN", "DOB", "HIGH", "PERSONAL_DATA", False, True),
    ("credit_score", 12, "FINANCIAL_BALANCE", "CREDIT_SCORE", "HIGH", "FINANCIAL", False, False),
    ("annual_income", 12, "FINANCIAL_BALANCE", "INCOME", "HIGH", "FINANCIAL", False, False),
    ("account_number", 10, "FINANCIAL_ACCOUNT", "ACCOUNT_NUMBER", "CRITICAL", "FINANCIAL", False,
     False),
    ("card_number", 11, "FINANCIAL_CARD", "CARD_NUMBER", "CRITICAL", "FINANCIAL", False, False),
    ("cvv", 11, "FINANCIAL_CARD", "CARD_SECURITY_CODE", "CRITICAL", "FINANCIAL", False, False),
    ("balance", 12, "FINANCIAL_BALANCE", "BALANCE", "HIGH", "FINANCIAL", False, False),
]
RULE_SCHEMA = ("column_name string, classification_id int, classification_name string, "
               "pii_type string, sensitivity_level string, gdpr_category string, "
               "gdpr_special_category boolean, requires_consent boolean")
SENSITIVITY_ORDER = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def pii_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PII_RULES, RULE_SCHEMA)


def catalog_from_tables(tables: dict[str, DataFrame], catalog: str = "banking",
                        schema: str = "bronze") -> DataFrame:
    """One row per column of each table with its type and non-null value count
    (one aggregate per table)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
        stacked = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col(f.name).alias("non_null_values"))
                            for f in df.schema.fields])
        parts.append(counts.select(F.inline(stacked)).select(
            F.lit(catalog).alias("catalog_name"), F.lit(schema).alias("schema_name"),
            F.lit(name).alias("table_name"), "column_name", "data_type", "non_null_values"))
    return union_all(parts)


def build_registry(catalog: DataFrame) -> DataFrame:
    """Registry entries for catalogue columns matched by the name rules."""
    rules = F.broadcast(pii_rules(catalog.sparkSession))
    return catalog.join(rules, "column_name").withColumn("is_active", F.lit(True)) \
                  .withColumn("retention_days", F.lit(2555))


def classify_columns(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    keys = ["catalog_name", "schema_name", "table_name", "column_name"]
    reg = registry.where("is_active").select(*keys, "classification_name", "pii_type",
                                             "sensitivity_level", "gdpr_category")
    j = catalog.join(reg, keys, "left")
    return j.withColumns({
        "is_pii": F.col("classification_name").isNotNull(),
        "tags": F.filter(F.array(F.col("pii_type"), F.col("sensitivity_level"),
                                 F.col("gdpr_category")), lambda x: x.isNotNull()),
    })


def _rank(col: F.Column) -> F.Column:
    return F.array_position(F.array(*[F.lit(s) for s in SENSITIVITY_ORDER]), col)


def pii_columns_by_table(registry: DataFrame) -> DataFrame:
    act = registry.where("is_active")
    return act.groupBy("catalog_name", "schema_name", "table_name").agg(
        F.count(F.lit(1)).alias("pii_column_count"),
        F.sort_array(F.collect_list("column_name")).alias("pii_columns"),
        F.sort_array(F.collect_list("pii_type")).alias("pii_types"),
        F.max_by("sensitivity_level", _rank(F.col("sensitivity_level")))
         .alias("highest_sensitivity"),
        F.when(F.bool_or("gdpr_special_category"), "YES").otherwise("NO")
         .alias("contains_special_category"))


def pii_by_classification(registry: DataFrame) -> DataFrame:
    qualified = F.concat_ws(".", "catalog_name", "schema_name", "table_name", "column_name")
    return registry.where("is_active").groupBy(
        "classification_name", "pii_type", "sensitivity_level", "gdpr_category").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.sort_array(F.collect_list(qualified)).alias("columns"))


def pii_special_category(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("is_active") & F.col("gdpr_special_category")).select(
        "catalog_name", "schema_name", "table_name", "column_name", "pii_type",
        "requires_consent", "retention_days")


def pii_registry_summary(registry: DataFrame) -> DataFrame:
    act = registry.where("is_active")
    return act.agg(
        F.count_distinct("catalog_name", "schema_name", "table_name").alias("tables_with_pii"),
        F.count(F.lit(1)).alias("total_pii_columns"),
        F.count_if(F.col("sensitivity_level") == "CRITICAL").alias("critical_columns"),
        F.count_if(F.col("gdpr_special_category")).alias("special_category_columns"),
        F.count_if(F.col("requires_consent")).alias("consent_required_columns"))
