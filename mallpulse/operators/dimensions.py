"""Shops, sites and leases: the row sets of the mall and tenant reports.

These tables describe the programme's set-up and are small next to the sales. Each function
returns a table no larger than the shop or lease mapping it starts from, so callers may
broadcast the result once the underlying tables have passed their size check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import recode


def shop_directory(shop: DataFrame, mall: DataFrame, non_shop_ids: Sequence[int],
                   real_malls_only: bool = False) -> DataFrame:
    """Shops that count for mall sales with their site's name as ``mall_name``.

    Service points listed in ``non_shop_ids`` and shops whose ``mall_id`` matches no site are
    left out. Any site counts unless ``real_malls_only`` keeps just ``is_mall = 1``.
    """
    sites = mall
    if real_malls_only:
        sites = sites.where(F.col("is_mall") == 1)
    sites = sites.select("mall_id", F.col("name_sc").alias("mall_name"))
    return (shop.where(~F.col("shop_id").isin(list(non_shop_ids)))
            .select("shop_id", "mall_id")
            .join(sites, "mall_id", "inner")
            .select("shop_id", "mall_name"))


def shop_sites(shop: DataFrame, mall: DataFrame, non_shop_ids: Sequence[int]) -> DataFrame:
    """Shops that count for mall sales with the id of their site; see :func:`shop_directory`."""
    return (shop.where(~F.col("shop_id").isin(list(non_shop_ids))).select("shop_id", "mall_id")
            .join(mall.select("mall_id"), "mall_id").select("shop_id", "mall_id"))


def active_contracts(contract: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per mapping row of a lease with ``status = 0``, with the lease's type code.

    Repeated mapping rows stay repeated; units that match no shop are kept.
    """
    active = contract.where(F.col("status") == 0).select("contract_id", "contract_type")
    return (mapping.select("contract_id", "shop_id")
            .join(active, "contract_id", "inner")
            .select("contract_id", "contract_type", "shop_id"))


def contract_type_labels(contract: DataFrame, labels: Mapping[int, str]) -> DataFrame:
    """Each lease with its type code turned into its label (unknown codes as digits)."""
    return contract.select("contract_id", recode("contract_type", labels).alias("contract_type_label"))


def tenant_directory(shop: DataFrame, category: DataFrame, mall: DataFrame, leases: DataFrame,
                     non_shop_ids: Sequence[int], labels: Mapping[int, str]) -> DataFrame:
    """Shops in real malls with a category, one row per active lease mapping row.

    ``leases`` is :func:`active_contracts`. A shop with two active leases has two rows.
    """
    sites = mall.where(F.col("is_mall") == 1).select("mall_id", F.col("name_sc").alias("mall_name"))
    categories = category.select("category_id", F.col("name_sc").alias("category_sc"))
    shops = (shop.where(~F.col("shop_id").isin(list(non_shop_ids)))
             .select("shop_id", "shop_code", F.col("name_sc").alias("shop_name"), "mall_id", "category_id"))
    return (shops.join(categories, "category_id", "inner")
            .join(sites, "mall_id", "inner")
            .join(leases.select("shop_id", "contract_id", "contract_type"), "shop_id", "inner")
            .select("shop_id", "shop_code", "shop_name", "mall_name", "category_sc",
                    recode("contract_type", labels).alias("contract_type"), "contract_id"))
