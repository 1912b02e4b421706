"""The quality rules of the silver and gold datasets.

Rule names and predicates are part of the published interface (they appear
in metrics and error messages), so they are listed here together, as text:
14 silver rules and 12 gold rules, 26 in all.
"""

from __future__ import annotations

from storeline.operators.expectations import Rule, RuleSet

# The e-mail shape: local part, '@', a host with at least one literal dot and a
# top-level domain of two or more letters. The dot is written [.] so that SQL
# string escaping cannot turn it into "any character".
EMAIL_PATTERN = "^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$"

SILVER_CUSTOMERS = RuleSet("silver_customers", (
    Rule("customer_id_no_nulo", "customer_id IS NOT NULL", "fail"),
    Rule("segmento_permitido", "segment IN ('Retail', 'Premium')", "drop"),
    Rule("email_formato_valido", f"email RLIKE '{EMAIL_PATTERN}'", "warn"),
))
SILVER_PRODUCTS = RuleSet("silver_products", (
    Rule("product_id_no_nulo", "product_id IS NOT NULL", "fail"),
    Rule("precio_unitario_positivo", "unit_price > 0", "drop"),
    Rule("stock_no_negativo", "stock >= 0", "warn"),
))
SILVER_ORDERS = RuleSet("silver_orders", (
    Rule("order_id_no_nulo", "order_id IS NOT NULL", "fail"),
    Rule("estado_pedido_permitido", "status IN ('completado', 'en_proceso', 'cancelado')", "drop"),
    Rule("total_pedido_no_negativo", "order_total >= 0", "warn"),
))
SILVER_ORDER_LINES = RuleSet("silver_order_lines", (
    Rule("order_item_id_no_nulo", "order_item_id IS NOT NULL", "fail"),
    Rule("cantidad_positiva", "quantity > 0", "drop"),
    Rule("order_id_no_nulo", "order_id IS NOT NULL", "drop"),
    Rule("product_id_no_nulo", "product_id IS NOT NULL", "drop"),
    Rule("descuento_en_rango", "discount BETWEEN 0 AND 1", "warn"),
))
DIM_CUSTOMER = RuleSet("dim_customer", (
    Rule("customer_key_no_nulo", "customer_key IS NOT NULL", "fail"),
    Rule("segmento_dimension_valido", "segment IN ('Retail', 'Premium')", "warn"),
))
DIM_PRODUCT = RuleSet("dim_product", (
    Rule("product_key_no_nulo", "product_key IS NOT NULL", "fail"),
    Rule("precio_lista_positivo", "list_price > 0", "warn"),
))
DIM_DATE = RuleSet("dim_date", (
    Rule("date_key_no_nulo", "date_key IS NOT NULL", "fail"),
    Rule("anio_valido", "year >= 2020", "warn"),
))
FACT_SALES = RuleSet("fact_sales", (
    Rule("llaves_dimensionales_presentes",
         "customer_key IS NOT NULL AND product_key IS NOT NULL AND date_key IS NOT NULL", "fail"),
    Rule("cantidad_fact_positiva", "quantity > 0", "drop"),
    Rule("precio_fact_positivo", "unit_price > 0", "drop"),
    Rule("descuento_fact_en_rango", "discount >= 0 AND discount <= 1", "drop"),
    Rule("monto_total_no_negativo", "net_amount >= 0", "drop"),
    Rule("total_cabecera_no_negativo", "order_total >= 0", "warn"),
))

SILVER_RULES = {
    "customers": SILVER_CUSTOMERS,
    "products": SILVER_PRODUCTS,
    "orders": SILVER_ORDERS,
    "order_lines": SILVER_ORDER_LINES,
}
ALL_RULESETS = (SILVER_CUSTOMERS, SILVER_PRODUCTS, SILVER_ORDERS, SILVER_ORDER_LINES,
                DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_SALES)
