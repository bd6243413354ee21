"""Fixed domain values of the valuation data and the valuation form."""

from __future__ import annotations

# Ages are measured against this model year; it is a parameter, never the clock.
REFERENCE_YEAR = 2026

ROW_ID = "row_id"
TARGET = "Selling_Price"

# Raw listing feed columns, in stored order.
LISTING_COLUMNS = [
    "row_id", "listed_at", "Car_Name", "Year", "Selling_Price", "Present_Price",
    "Driven_kms", "Fuel_Type", "Selling_type", "Transmission", "Owner",
]
LISTING_NUMERIC = ["Year", "Selling_Price", "Present_Price", "Driven_kms", "Owner"]
LISTING_TEXT = ["Car_Name", "Fuel_Type", "Selling_type", "Transmission"]

# Model inputs: numeric block first, then the categorical block.
NUMERIC_INPUTS = ["Present_Price", "Driven_kms", "Owner", "Car_Age"]
CATEGORICAL_INPUTS = ["Fuel_Type", "Selling_type", "Transmission"]
# Dimensions of the category summary, in report order.
CATEGORY_DIMENSIONS = ["Fuel_Type", "Selling_type", "Transmission"]

# Hold-out split: seed and test share in percent.
SPLIT_SEED = 42
TEST_PERCENT = 20

# Model names in their declaration order; this order breaks exact metric ties.
MODEL_ORDER = ["Linear Regression", "Random Forest", "Gradient Boosting"]

# Valuation form defaults for unanswered fields.
FORM_DEFAULTS = {
    "Present_Price": 6.0,
    "Driven_kms": 30000,
    "Owner": 0,
    "Car_Age": 5,
    "Fuel_Type": "Petrol",
    "Selling_type": "Dealer",
    "Transmission": "Manual",
}
# Ranges and label lists the valuation form accepts.
FORM_PRICE_RANGE = (0.5, 300.0)
FORM_KMS_RANGE = (0, 300000)
FORM_OWNER_VALUES = [0, 1, 2, 3]
FORM_AGE_RANGE = (0, 30)
FORM_FUEL_LABELS = ["Petrol", "Diesel", "CNG"]
FORM_SELLER_LABELS = ["Dealer", "Individual"]
FORM_TRANSMISSION_LABELS = ["Manual", "Automatic"]
# Largest showroom price seen when the production model was trained, in lakh.
TRAINING_MAX_PRESENT_PRICE = 92.6
# Upper limit shown in the price caption, in lakh (3 crore).
FORM_PRICE_LIMIT_LAKH = 300.0

# The "dearer diesel automatic" overrides of the direction check.
WHAT_IF_OVERRIDES = {"Present_Price": 25.0, "Fuel_Type": "Diesel", "Transmission": "Automatic"}

# One lakh in rupees.
RUPEES_PER_LAKH = 100000
