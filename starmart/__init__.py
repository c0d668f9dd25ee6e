"""starmart: a Spark engine for a hiring star-schema data mart.

Raw application lines are cleaned, validated per delivered file and loaded
into five dimensions and one fact table with stable surrogate keys; the mart
then answers hiring KPIs, chart datasets and integrity checks. Everything is
expressed as DataFrame operations so that it scales out with the cluster.
"""

__version__ = "0.1.0"
