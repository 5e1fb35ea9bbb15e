"""Column names shared across jobs."""

INVERTER_KEY = ("plant_id", "source_key")
PLANT_TIME_KEY = ("plant_id", "ts")
READING_KEY = ("ts", "plant_id", "source_key")

POWER_MEASURES = ("dc_power", "ac_power")
WEATHER_MEASURES = ("ambient_temperature", "module_temperature", "irradiation")
CALENDAR_COLUMNS = ("hour", "day", "month")

# Label column, and feature columns in feature vector order.
LABEL = "ac_power"
FEATURES = (
    "irradiation",
    "ambient_temperature",
    "module_temperature",
    "dc_power",
    "hour",
    "day",
    "month",
)

# Values of the `model` column in predictions and metrics.
LINEAR_MODEL = "LinearRegression"
TREE_MODEL = "GBTRegressor"
