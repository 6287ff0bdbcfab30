"""Fixed IDs and codes from the route-sales system, used in job filters."""

# The tenant that owns the order menu and the default change feed.
NATIONAL = "National"

# Units of measure (PRODUCT_UOM IDs).
PIECE = 860
TRAY = 861

# Seller types (SELLER_TYPE IDs).
DELIVERY_SELLER = 909
PRESALE_SELLER = 911

# Address types.
INVOICE_ADDRESS = 741
DELIVERY_ADDRESS = 742

# Position hierarchy levels.
DIVISION_POSITION = 5
SUPERVISOR_POSITION = 7
SELLER_POSITION = 8

# Product hierarchy levels: the SKU, then its ancestors from parent to root.
SKU_LEVEL = 5
ANCESTOR_LEVELS = {"line": 4, "segment": 3, "category": 2, "brand": 1, "company": 6}

# The base price list.
BASE_PRICE_LIST_ID = 1
BASE_PRICE_LIST_CODE = "Default"

# Channel hierarchy levels from root to leaf, mapped to their list types.
CHANNEL_LEVELS = {
    "national": "NATIONAL_CHANNEL_TYPE",
    "account": "ACCOUNT_CHANNEL_TYPE",
    "sub_chain": "SUB_CHAIN_TYPE",
    "format": "FORMAT_CHANNEL_TYPE",
}
FORMAT_CHANNEL = CHANNEL_LEVELS["format"]

# Root of the location hierarchy and the sales regions directly below it.
COUNTRY = "MX"
REGIONS = ("SRT", "CTR", "MTR", "NRT", "ZNF", "ZND")

# Product group types (PRODUCT_TAGGING codes).
INVENTORY_SPLIT = "INVSPLIT"
ORDER_MENU = "MENU_STK_O"
SEGMENT_TAGS = ("MUST_SELL", "FOCUS")
