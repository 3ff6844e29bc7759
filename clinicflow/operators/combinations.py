"""Diseases that the same patients have."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A set of diseases is reported if at least one patient in this many has all of them.
ONE_PATIENT_IN = 10_000


def disease_combinations(register: DataFrame, one_patient_in: int = ONE_PATIENT_IN) -> DataFrame:
    """Sets of two or more diagnosis codes that enough patients have, with their share and lift.

    ``register`` has one record per patient with an array ``diagnoses`` of distinct codes.  Lift
    is the set's share of all patients, divided by the share that chance would give it: 1
    means as often as by chance.  Patients with a single diagnosis count for the shares but are
    in no set, so the search for frequent sets leaves them out.
    """
    patients = register.select("diagnoses")
    everyone = patients.count()
    several = patients.where(F.size("diagnoses") > 1).withColumnRenamed("diagnoses", "items")
    enough = -(-everyone // one_patient_in)
    # Half a patient less keeps rounding from raising the bound.
    support = min(1.0, max(0.0, enough - 0.5) / max(1, several.count()))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(several).freqItemsets.where(F.size("items") > 1)
    single = patients.select(F.explode("diagnoses").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("patients"))
    # One number per code of the catalog.
    holders = single.agg(F.map_from_entries(F.collect_list(F.struct("code", "patients")))).scalar()
    by_chance = F.aggregate(
        F.transform("items", lambda code: F.col("holders")[code] / F.lit(float(everyone))), F.lit(1.0), lambda a, b: a * b
    )
    share = F.col("freq") / F.lit(float(everyone))
    return sets.withColumn("holders", holders).select(
        F.array_join(F.array_sort("items"), "+").alias("diagnosis_codes"),
        F.col("freq").alias("patients"),
        share.alias("share"),
        (share / by_chance).alias("lift"),
    )
