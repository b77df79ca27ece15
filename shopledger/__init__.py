"""Settlement analytics for marketplace sellers, built on Spark DataFrames.

Joins settlement statements to order lines and computes revenue, platform
fees, taxes, cost of goods, profit and commission, with breakdowns by SKU,
order status, province, buyer and fee type, for one report or for every
shop and day in a single job.
"""

__version__ = "0.1.0"
