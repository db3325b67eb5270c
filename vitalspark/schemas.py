"""Column layouts of the stored tables and the joined daily view."""

from __future__ import annotations

KEYS = ("subject_id",)

# Nutrients of the stored daily nutrition table, in stored order.
NUTRIENTS = (
    "fat_g", "saturated_fat", "polyunsaturated_fat", "monounsaturated_fat", "trans_fat",
    "cholesterol", "carbohydrates_g", "protein_g", "fiber", "sugar", "sodium_mg",
    "potassium", "vitamin_a", "vitamin_c", "calcium", "iron",
)
# Nutrient columns added to the stored table after its first version.
LATER_NUTRIENTS = ("trans_fat", "potassium", "vitamin_a", "vitamin_c", "calcium", "iron")

NUTRITION_COLUMNS = ("subject_id", "date", "calories", *NUTRIENTS, "meal_count", "created_at")
NUTRITION_TYPES = {"subject_id": "bigint", "date": "date", "calories": "int",
                   **{n: "double" for n in NUTRIENTS}, "meal_count": "int",
                   "created_at": "timestamp_ntz"}

ACTIVITY_COLUMNS = ("subject_id", "date", "calories_burned", "distance", "steps",
                    "activity_count", "created_at")
ACTIVITY_TYPES = {"subject_id": "bigint", "date": "date", "calories_burned": "int",
                  "distance": "double", "steps": "int", "activity_count": "int",
                  "created_at": "timestamp_ntz"}

# The eleven double measures of a smart-scale reading, then its two integers.
BODY_DOUBLES = (
    "weight_lb", "bmi", "body_fat_pct", "fat_free_body_weight_lb", "subcutaneous_fat_pct",
    "visceral_fat", "body_water_pct", "skeletal_muscle_pct", "muscle_mass_lb",
    "bone_mass_lb", "protein_pct",
)
BODY_INTS = ("bmr_kcal", "metabolic_age")
BODY_MEASURES = BODY_DOUBLES + BODY_INTS
BODY_COLUMNS = ("subject_id", "date", *BODY_MEASURES, "created_at")
BODY_TYPES = {"subject_id": "bigint", "date": "date", **{m: "double" for m in BODY_DOUBLES},
              **{m: "int" for m in BODY_INTS}, "created_at": "timestamp_ntz"}

LAB_COLUMNS = (
    "subject_id", "test_date", "panel_name", "test_name", "result_value", "result_text",
    "result_flag", "result_unit", "reference_range_text", "reference_range_low",
    "reference_range_high", "is_abnormal", "notes", "lab_name", "created_at",
)
LAB_TYPES = {"subject_id": "bigint", "test_date": "date", "panel_name": "string",
             "test_name": "string", "result_value": "double", "result_text": "string",
             "result_flag": "string", "result_unit": "string",
             "reference_range_text": "string", "reference_range_low": "double",
             "reference_range_high": "double", "is_abnormal": "boolean", "notes": "string",
             "lab_name": "string", "created_at": "timestamp_ntz"}
# Optional lab texts that a load stores as '' rather than NULL.
LAB_OPTIONAL_TEXTS = ("result_text", "result_flag", "result_unit", "reference_range_text", "notes")
DEFAULT_LAB_NAME = "Quest Diagnostics"

# Names of the stored daily tables, as reported by loads and quality checks.
NUTRITION_TABLE = "nutrition_daily"
ACTIVITY_TABLE = "activity_daily"
BODY_TABLE = "body_composition"
LAB_TABLE = "lab_results"

# The joined daily view: nutrition columns under their display names.
NUTRITION_VIEW_NAMES = {"calories": "calories_intake", "protein_g": "protein",
                        "fat_g": "fat", "carbohydrates_g": "carbs"}
DAILY_COLUMNS = (
    "subject_id", "date", "calories_intake", "protein", "fat", "carbs", "fiber", "sugar",
    "saturated_fat", "polyunsaturated_fat", "monounsaturated_fat", "trans_fat", "cholesterol",
    "sodium_mg", "potassium", "vitamin_a", "vitamin_c", "calcium", "iron", "meal_count",
    "calories_burned", "distance", "steps", "activity_count", *BODY_MEASURES, "net_calories",
)
