"""Synthetic cohort generation, with clinical features that worsen with a randomly sampled retinopathy grade."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from riskloom.functions.clinical import label_from_grade
from riskloom.functions.draws import KeyedRandom
from riskloom.runtime import estimate_num_partitions
from riskloom.spec import COHORT_COLUMNS, GRADES, LABEL, SEED

# Probability of each grade from 0 to 4.
GRADE_PROBABILITIES = (0.49, 0.07, 0.15, 0.10, 0.19)

# Clipped normal distributions: (mean at grade 0, change in mean by grade 4, standard deviation, min, max).
MEASURE_DISTRIBUTIONS = {
    "age": (52, 8, 10, 25, 80),
    "diabetes_duration_years": (7, 8, 4, 0.5, 30),
    "hba1c": (7.5, 3.5, 1.2, 5.5, 14),
    "fasting_blood_sugar": (130, 80, 30, 70, 400),
    "systolic_bp": (128, 20, 15, 90, 200),
    "diastolic_bp": (0, 0, 5, 60, 120),
    "bmi": (26.5, 2, 4, 16, 45),
    "serum_creatinine": (1, 1.2, 0.4, 0.5, 8),
    "ldl_cholesterol": (110, 20, 30, 40, 250),
    "hdl_cholesterol": (45, -8, 10, 20, 90),
    "triglycerides": (150, 60, 50, 50, 600),
}
# Mean diastolic pressure as a fraction of the patient's systolic pressure.
DIASTOLIC_RATIO = 0.62

# Bernoulli distributions: (probability at grade 0, change in probability by grade 4).
FLAG_DISTRIBUTIONS = {
    "gender": (0.56, 0),
    "smoker": (0.20, 0),
    "hypertension": (0.55, 0.2),
    "on_insulin": (0.30, 0.3),
    "family_history": (0.40, 0),
    "rural_urban": (0.60, 0),
}


def generate_cohort(
    spark: SparkSession, size: int = 2000, seed: int = SEED
) -> DataFrame:
    """Generate ``size`` synthetic patients with IDs from 0. Each row depends only on the seed and its ID."""
    rng = KeyedRandom(seed, "patient_id")
    grade = sum(
        (rng.uniform("grade") >= cutoff).cast("int")
        for cutoff in accumulate(GRADE_PROBABILITIES[:-1])
    )
    patients = spark.range(
        size, numPartitions=estimate_num_partitions(spark, size)
    ).toDF("patient_id")

    severity = col("dr_grade") / max(GRADES)
    columns = {LABEL: label_from_grade(col("dr_grade"))}
    for name, (
        base_mean,
        slope,
        std,
        min_value,
        max_value,
    ) in MEASURE_DISTRIBUTIONS.items():
        mean = (
            DIASTOLIC_RATIO * columns["systolic_bp"]
            if name == "diastolic_bp"
            else base_mean + slope * severity
        )
        columns[name] = least(
            greatest(rng.normal(name, mean, std), lit(min_value)), lit(max_value)
        )
    columns |= {
        name: rng.happens(name, prob + slope * severity)
        for name, (prob, slope) in FLAG_DISTRIBUTIONS.items()
    }
    cohort = patients.withColumn("dr_grade", grade).withColumns(columns)
    return cohort.select(
        *(col(name).cast(dtype) for name, dtype in COHORT_COLUMNS.items())
    )
