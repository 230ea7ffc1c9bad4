"""Forecasting, segmentation and scoring models.

Features are built with Spark SQL, and models are fitted with MLlib or from sums over all rows.
Fitted parameters are applied as column expressions, or stored in a table when their size grows
with the data.
"""
