"""The sales schema and related domain constants.

Column names are in Spanish to match the source files: ``fecha`` is the raw sale date string,
``cantidad`` the units sold and ``precio_unitario`` the unit price.
"""

TEXT_COLUMNS = ("fecha", "region", "producto")
NUMBER_COLUMNS = ("cantidad", "precio_unitario")
SALES_COLUMNS = TEXT_COLUMNS + NUMBER_COLUMNS

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(38,4)"
MONEY_TYPE = "decimal(38,2)"

SALES_SCHEMA = f"fecha string, region string, producto string, cantidad bigint, precio_unitario {PRICE_TYPE}"

# Canonical names of the four sales regions. Other regions are accepted as is.
REGIONS = ("Norte", "Sur", "Este", "Oeste")

# The hour of the morning run, in the same local time zone as the arrival timestamps.
RUN_HOUR = 8

# Null markers that spreadsheets and dataframe libraries write to CSV fields.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
