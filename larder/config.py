"""Business constants of the back office. Every report takes these as defaults."""

from __future__ import annotations

# Local time zone of the sites; stored timestamps are UTC wall clock.
LOCAL_TZ = "Pacific/Auckland"

# The prior-year comparison shifts by 364 days so weekdays line up.
PRIOR_YEAR_DAYS = 364

# Fact grains: quarter-hour and daily rows of the date-period dimension.
QUARTER_HOUR_GRAIN = 15
PRODUCT_SALE = 1
NON_PRODUCT_SALE = 2

# Display names of the pods (points of delivery), keyed by stored code.
POD_NAMES = {"FC": "Counter", "DT": "Drive-Thru", "CSO": "Kiosk", "DELIVERY": "Delivery"}

# Sort weight of pods in the sales reports; any other pod sorts at 99 and a total at 0.
POD_SORT = {"CSO": 1, "DT": 2, "FC": 3}
POD_SORT_OTHER = 99
GRAND_SORT_OFFSET = 50

# Local day parts: (first hour, last hour, label, weight).
DAY_PARTS = (
    (0, 4, "Overnight (00-05)", 1),
    (5, 10, "Breakfast (05-11)", 2),
    (11, 16, "Day (11-17)", 3),
    (17, 23, "Night (17-24)", 4),
)
DAY_PART_TOTAL = "Total (00-24)"

# Tender business codes (tender_type.tender_code).
ELECTRONIC_TENDER_CODES = (10, 13, 16, 19, 21)
OFFLINE_CARD_CODE = 9
PETTY_CASH_CODE = 22
GIFT_COUPON_CATEGORY = "TENDER_GIFT_COUPON"
MOBILE_ORDER_TENDER = "MOP"
SYSTEM_POD = "SYS"

# Sales tax on transfers: 15% where the receiving site is in these countries, else 10%.
HIGH_TAX_COUNTRIES = ("NZ", "FJ")
HIGH_TAX_RATE = "0.15"
LOW_TAX_RATE = "0.10"

# Waste shifts per stock day.
WASTE_SHIFTS = (1, 2, 3, 4)

# Stock item type codes and count frequency ids, with their display names.
ITEM_TYPE_NAMES = {"F": "Food", "P": "Paper", "S": "Supplies", "H": "Happy Meal", "N": "No Recipe"}
COUNT_FREQUENCY_NAMES = {1: "Daily", 2: "Never", 3: "Weekly", 4: "Monthly"}
MISSING_LABEL = "—"

# Concept given to report modules that carry none.
DEFAULT_CONCEPT_ID = 129
