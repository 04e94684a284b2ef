"""Column names for the ``purchases`` and ``products`` tables."""

CUSTOMER_COL = "fk_cliente"
DATE_COL = "fk_fecha_servicio"
PRODUCT_COL = "fk_producto"
QUANTITY_COL = "cantidad_producto"

PRODUCT_KEY = "pk_producto"
# Business unit, brand, name, variant and family.
PRODUCT_ATTRIBUTES = [
    "unidad_negocio",
    "marca_negocio",
    "nombre_producto",
    "nombre_subproducto",
    "familia_producto",
]
