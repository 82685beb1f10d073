"""Domain constants: platforms, statuses, payment methods and placeholders."""

PLATFORMS = ("base", "shopify", "rakuten", "furusato", "tabechoku")

# Maps status codes in order documents to dashboard display names.
STATUS_NAMES = {
    "unpaid": "入金待ち",
    "pending": "未対応",
    "dealing": "対応中",
    "dispatched": "対応済",
    "cancelled": "キャンセル",
}
DEFAULT_STATUS = "未処理"
UNPAID = STATUS_NAMES["unpaid"]
CANCELLED = STATUS_NAMES["cancelled"]
# Statuses of orders that still have to be shipped.
OPEN_STATUSES = ("入金待ち", "未対応", "対応中", "未処理", "処理中")

# Maps payment codes in order documents to dashboard display names.
PAYMENT_NAMES = {
    "base_bt": "BASE銀行振込",
    "creditcard": "クレジットカード",
    "cvs": "コンビニ決済",
    "bnpl": "BNPL",
    "carrier": "キャリア決済",
    "paypal": "PayPal",
    "amazon_pay": "AmazonPay",
}

# Placeholders for an unnamed line item and for a field missing from an order list.
UNNAMED_PRODUCT = "商品名不明"
NOT_FOUND = "取得不可"

# Default units for line items: pieces in order documents, kilograms in direct writes.
DOCUMENT_UNIT = "個"
STORE_UNIT = "kg"

# Days of the week, starting with Sunday.
DAY_NAMES = ("日", "月", "火", "水", "木", "金", "土")
