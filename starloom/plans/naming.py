"""Portuguese table and column names for the model, for SQL and dashboards that depend on them."""

from pyspark.sql import DataFrame

from starloom.operators.rows import Tables

# Maps each table to its Portuguese name and its column renames, in output column order.
PORTUGUESE_NAMES = {
    "dim_geolocation": (
        "Dim_Geolocalizacao",
        {
            "zip_prefix": "geolocation_zip_code_prefix",
            "latitude": "latitude",
            "longitude": "longitude",
            "geo_key": "id_geolocalizacao",
        },
    ),
    "dim_customer": (
        "Dim_Cliente",
        {
            "customer_unique_id": "id_negocio_cliente",
            "customer_city": "cidade_cliente",
            "customer_state": "estado_cliente",
            "geo_key": "id_geolocalizacao",
            "customer_key": "id_cliente",
        },
    ),
    "dim_product": (
        "Dim_Produto",
        {
            "product_id": "id_negocio_produto",
            "category": "categoria_produto",
            "product_key": "id_produto",
        },
    ),
    "dim_seller": (
        "Dim_Vendedor",
        {
            "seller_id": "id_negocio_vendedor",
            "seller_city": "cidade_vendedor",
            "seller_state": "estado_vendedor",
            "geo_key": "id_geolocalizacao",
            "seller_key": "id_vendedor",
        },
    ),
    "dim_date": (
        "Dim_Tempo",
        {
            "purchase_date": "data",
            "year": "ano",
            "month": "mes",
            "day": "dia",
            "quarter": "trimestre",
            "date_key": "id_tempo",
        },
    ),
    "fact_sales": (
        "Fato_Vendas",
        {
            "product_key": "id_produto",
            "customer_key": "id_cliente",
            "seller_key": "id_vendedor",
            "date_key": "id_tempo",
            "order_id": "id_pedido",
            "price": "preco",
            "freight_value": "valor_frete",
        },
    ),
}


def rename_to_portuguese(model: Tables) -> dict[str, DataFrame]:
    """Rename the six model tables and their columns to Portuguese, for ``query_model`` or ``write_tables``."""
    return {
        portuguese_name: model[name]
        .select(*column_mapping)
        .toDF(*column_mapping.values())
        for name, (portuguese_name, column_mapping) in PORTUGUESE_NAMES.items()
    }
