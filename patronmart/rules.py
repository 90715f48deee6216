"""Business rules: dates, thresholds and product terms. Text is matched exactly as written."""

from datetime import date

# Start date of daily time series.
HISTORY_START = date(2017, 1, 1)

# Consumption tax included in prices, as (first order date, percent). Earlier prices exclude tax.
TAX_RATE_SCHEDULE = ((date(2019, 1, 21), 8), (date(2019, 10, 1), 10))

# Thresholds in days, all inclusive.
YEAR_DAYS = 365
TWO_YEAR_DAYS = 730
SKINCARE_ACTIVE_DAYS = 120
MAKEUP_ACTIVE_DAYS = 180
FIRST_DELIVERY_DAYS = 20

# Frequency ranks start at F1 and are capped at this number of purchase days.
TOP_RANK = 4

# Campaign code prefix for birthday coupons.
BIRTHDAY_PREFIX = "HBD"

# Value of regular_flg for subscription goods in the product master.
SUBSCRIPTION_FLAG = "1"

# Keywords matched as substrings of product classes, categories, goods types and product names.
SKINCARE = "スキンケア"
MAKEUP = "メイク"
POINT_MAKEUP = "ポイントメイク"
BASE_MAKEUP = "ベースメイク"
SUBSCRIPTION = "定期"
TRIAL = "トライアル"
LOTION = "ローション"
SERUM = "セラム"

# Goods types containing any of these count as skincare sales, which includes all subscriptions.
SKINCARE_SALES_WORDS = (
    "スキンケア",
    "定期",
    "モイスチャー",
    "バイタライジング",
    "バランシング",
)

# Product classes (product_kbn), matched on the full value.
SAMPLE = "サンプル"
FULL_SIZE_MAKEUP = "メイク本品"
FULL_SIZE_SKINCARE = "スキンケア本品"

# Maps each makeup goods type to its categories.
MAKEUP_TYPES = {
    "ベースメイク本品": ("ファンデーション", "下地・コンシーラー", "仕上げ"),
    "ポイントメイク本品": ("アイメイク", "チーク", "ツール", "リップ"),
}

# Maps the mart date column of each of the four trial sets to its goods type.
TRIAL_SETS = {
    "first_mtr_date": "メイクトライアル",
    "first_smtr_date": "モイスチャートライアル",
    "first_sbtr_date": "バランシングトライアル",
    "first_svtr_date": "バイタライジングトライアル",
}

# The product line and the two products that have dedicated order counts in the mart.
MOISTURE_LINE = "モイスチャーライン"
MATTE_FOUNDATION = "マットスムースミネラルファンデーション"
NIGHT_FOUNDATION = "ナイトミネラルファンデーション"
