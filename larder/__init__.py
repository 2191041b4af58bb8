"""larder: restaurant back-office analytics on Spark.

Reports and jobs for a multi-site restaurant back office -- sales by pod, day part
and hour, cash and tender reconciliation, product and ingredient mix, stock ledgers,
inter-site transfers, waste costing and data-quality audits -- written as lazy
Spark DataFrame plans that run over every site and date at once.
"""

__version__ = "0.1.0"
