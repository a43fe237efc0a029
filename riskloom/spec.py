"""The clinical vocabulary and the defaults that all jobs share."""

from __future__ import annotations

from dataclasses import dataclass

SEED = 42
THRESHOLD = 0.5
BATCH_SIZE = 32
MAX_EPOCHS = 30
EARLY_STOPPING_PATIENCE = 7
STARTUP_TRIALS = 5
FOCAL_ALPHA = 0.25
FOCAL_GAMMA = 2.0
IMAGE_DROPOUT = 0.4
DROPOUT = 0.3

LABEL = "complication_label"
GRADES = (0, 1, 2, 3, 4)
SPLITS = ("train", "val", "test")

# The continuous measures in model input order, with the lowest and highest value that the risk form takes.
FORM_LIMITS = {
    "age": (25, 85),
    "diabetes_duration_years": (1, 30),
    "hba1c": (5.5, 14),
    "fasting_blood_sugar": (70, 400),
    "systolic_bp": (90, 200),
    "diastolic_bp": (60, 120),
    "bmi": (16, 45),
    "serum_creatinine": (0.5, 8),
    "ldl_cholesterol": (40, 250),
    "hdl_cholesterol": (20, 90),
    "triglycerides": (50, 600),
}

# The flags in model input order, with the form's answers that mean 0 and 1.
FORM_CHOICES = {
    "gender": ("Female", "Male"),
    "smoker": ("No", "Yes"),
    "hypertension": ("No", "Yes"),
    "on_insulin": ("No", "Yes"),
    "family_history": ("No", "Yes"),
    "rural_urban": ("Rural", "Urban"),
}

# The endings of a picture file, most preferred first.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")


@dataclass(frozen=True)
class FeatureSpec:
    """The columns that a model reads: measures, which are scaled, and then flags, which are not."""

    measures: tuple[str, ...]
    flags: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        return self.measures + self.flags


CLINICAL_FEATURE_SPEC = FeatureSpec(tuple(FORM_LIMITS), tuple(FORM_CHOICES))

# The columns of a cohort file, in order, with their types.
COHORT_COLUMNS = {
    "patient_id": "bigint",
    "dr_grade": "int",
    LABEL: "int",
    **{
        name: "int" if name == "age" else "double"
        for name in CLINICAL_FEATURE_SPEC.measures
    },
    **dict.fromkeys(CLINICAL_FEATURE_SPEC.flags, "int"),
}
