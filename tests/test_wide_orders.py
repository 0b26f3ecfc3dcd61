"""Test the shuffles used to build the denormalized order lines table."""

from tallyard.plans import sales, sales_sql
from tallyard.session import settings_applied
from tests.support import assert_matches_sql
from tests.test_plans import shuffle_keys


def test_order_lines_are_shuffled_only_by_order_and_by_variant(spark, messy_dir):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        order_lines = sales.unified_order_lines(spark, messy_dir)
        sales_keys = ["product_variant_id", "id", "order_id"]
        catalog_keys = ["id_variant", "product_id", "id_product"]
        assert [
            key.replace("id_order", "id") for key in shuffle_keys(order_lines)
        ] == sales_keys + catalog_keys
        assert_matches_sql(order_lines, messy_dir, sales_sql.UNIFIED_ORDER_LINES)
