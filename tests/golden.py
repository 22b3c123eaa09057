"""Twelve hand-made export lines with hand-derived answers (made up for the tests).

They exercise fan-out (one animal with two subtypes and two sterilization
states), leap-day birthdays, a shared timestamp, doubled quotes and inner
stars, Unknown and missing sex, a null outcome, exact repeats, a negative age
and an animal whose colour changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

DISPLAY_HEADER = [
    "Animal ID", "Name", "DateTime", "MonthYear", "Date of Birth", "Outcome Type",
    "Outcome Subtype", "Animal Type", "Sex upon Outcome", "Age upon Outcome", "Breed", "Color",
]

LINES = [
    ("A000001", "Rex", "01/05/2020 09:00:00 AM", "Jan 2020", "03/10/2018", "Transfer", "Partner", "Dog", "Intact Male", "1 year", "Beagle", "Brown"),
    ("A000001", "Rex", "02/10/2020 12:00:00 PM", "Feb 2020", "03/10/2018", "Adoption", "", "Dog", "Neutered Male", "1 year", "Beagle", "Brown"),
    ("A000002", "*Mia", "02/28/2021 12:30:00 AM", "Feb 2021", "02/29/2020", "Adoption", "", "Cat", "Spayed Female", "11 months", "Siamese", "White"),
    ("A000002", "*Mia", "03/01/2021 10:00:00 AM", "Mar 2021", "02/29/2020", "Adoption", "", "Cat", "Spayed Female", "1 year", "Siamese", "White"),
    ("A000003", 'Sir "Tom", Jr', "05/31/2020 11:00:00 PM", "May 2020", "06/01/2009", "Adoption", "Foster", "Cat", "Neutered Male", "10 years", "Manx", "Black"),
    ("A000004", "Old*Bo*", "05/31/2020 11:00:00 PM", "May 2020", "05/31/2009", "Adoption", "", "Cat", "Spayed Female", "11 years", "Manx", "Gray"),
    ("A000005", "", "06/01/2020 08:00:00 AM", "Jun 2020", "06/01/2019", "Euthanasia", "Suffering", "Bird", "Unknown", "1 year", "Dove", "White"),
    ("A000006", "Ace", "06/02/2020 08:00:00 AM", "Jun 2020", "01/01/2015", "", "", "Dog", "NULL", "5 years", "Pug", "Tan"),
    ("A000007", "Pip", "07/04/2020 01:15:00 PM", "Jul 2020", "", "Adoption", "", "Cat", "Spayed Female", "", "Manx", "Black"),
    ("A000008", "Zed", "08/01/2020 03:00:00 PM", "Aug 2020", "09/01/2020", "Adoption", "", "Cat", "Spayed Female", "0 years", "Manx", "Black"),
    ("A000008", "Zed", "09/09/2020 03:00:00 PM", "Sep 2020", "09/01/2020", "Transfer", "", "Cat", "Spayed Female", "1 week", "Manx", "Gray"),
    ("A000007", "Pip", "07/04/2020 01:15:00 PM", "Jul 2020", "", "Adoption", "", "Cat", "Spayed Female", "", "Manx", "Black"),
]


def export_lines(spark: SparkSession) -> DataFrame:
    """The lines as a display-dialect export with arrival order ``seq`` 1..12."""
    rows = [line + (i + 1,) for i, line in enumerate(LINES)]
    schema = ", ".join(f"`{h}` string" for h in DISPLAY_HEADER) + ", seq bigint"
    return spark.createDataFrame(rows, schema)


def snapshot_lines(spark: SparkSession, ds: dt.date = dt.date(2023, 11, 1)) -> DataFrame:
    """The same lines served as one daily snapshot."""
    from pyspark.sql import functions as F

    return export_lines(spark).withColumn("ds", F.lit(ds))
