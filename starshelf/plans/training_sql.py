"""DuckDB reference queries for the model persistence jobs. Model training cannot be expressed in SQL."""

SAVED_VECTORS = """
SELECT 'user' AS side, user_no AS entity, features FROM user_factors
UNION ALL
SELECT 'item', CAST(item_id AS VARCHAR), features FROM item_factors"""
