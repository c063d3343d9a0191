"""Declared schemas of the loyalty source tables.

Every column is nullable. Ids are BIGINT, money DECIMAL(18,2), times zone-free; the member
sign-up time arrives as text and is parsed by :mod:`mallpulse.functions.signup_time`.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "loyalty_member": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("member_source", T.StringType()),
        T.StructField("created_datetime", T.StringType()),
        T.StructField("status", T.IntegerType()),
    ]),
    "mall": T.StructType([
        T.StructField("mall_id", T.LongType()),
        T.StructField("name_sc", T.StringType()),
        T.StructField("is_mall", T.IntegerType()),
    ]),
    "shop_category": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("name_sc", T.StringType()),
    ]),
    "shop": T.StructType([
        T.StructField("shop_id", T.LongType()),
        T.StructField("shop_code", T.StringType()),
        T.StructField("name_sc", T.StringType()),
        T.StructField("mall_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
    ]),
    "contract": T.StructType([
        T.StructField("contract_id", T.LongType()),
        T.StructField("contract_type", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
    ]),
    "contract_shop_mapping": T.StructType([
        T.StructField("contract_id", T.LongType()),
        T.StructField("shop_id", T.LongType()),
    ]),
    "purchase": T.StructType([
        T.StructField("sales_id", T.LongType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("invoice_original_amount", MONEY),
        T.StructField("sales_settlement_amount", MONEY),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("created_datetime", T.TimestampNTZType()),
    ]),
    "point_issue": T.StructType([
        T.StructField("sales_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("created_datetime", T.TimestampNTZType()),
        T.StructField("point", T.LongType()),
        T.StructField("issue_type", T.StringType()),
    ]),
    "coupon": T.StructType([
        T.StructField("coupon_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("coupon_type", T.StringType()),
        T.StructField("coupon_value", MONEY),
        T.StructField("issued_datetime", T.TimestampNTZType()),
        T.StructField("redeem_sales_id", T.LongType()),
        T.StructField("coupon_redeem_datetime", T.TimestampNTZType()),
    ]),
}

# Small tables of the programme's set-up: sites, categories, shops and leases.
DIMENSIONS: tuple[str, ...] = ("mall", "shop_category", "shop", "contract", "contract_shop_mapping")

PURCHASE_COLUMNS: tuple[str, ...] = tuple(f.name for f in SCHEMAS["purchase"].fields)


class SchemaError(ValueError):
    """A source table lacks a required column or holds values of the wrong type."""
