"""Business definitions shared by all views, reports and models built on the fact table."""

# Cleaning fills a missing product name with the category plus this suffix.
UNKNOWN_PRODUCT = " - Unknown Product"

# Reports only include sales with a positive price.
HAS_POSITIVE_PRICE = "unit_price > 0"
# A sale with a null return flag counts as neither returned nor not returned.
IS_NOT_RETURNED = "return_flag = false"
HAS_KNOWN_PRODUCT = (
    f"(product_name IS NOT NULL AND NOT endswith(product_name, '{UNKNOWN_PRODUCT}'))"
)

# The booking period, which can differ from the month of the sale date.
BOOKED_MONTH = ("year", "month", "yearmonth")

# The grain for change tracking and aggregate refreshes. Malformed values map to 'other'.
SALE_MONTH = r"if(yearmonth RLIKE r'^\d{4}-\d\d\z', yearmonth, 'other')"

REGION = "initcap(region)"
# Negative units are data entry errors. Cast to bigint so abs() of the minimum int cannot overflow.
UNITS = "abs(bigint(units_sold))"
