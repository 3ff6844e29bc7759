"""clinicflow: cleaning and analysing patient encounter files with Spark.

Daily headered CSV files of patient diagnoses land in feed folders.  clinicflow
validates and types them, profiles their quality, cleans them per batch date
(median-age and latest-date imputation) and publishes a cleaning report plus
gender ratios, disease frequencies, age-band counts, senior flags and a
weekday trend, in batch or as a stream.
"""

__version__ = "0.1.0"
