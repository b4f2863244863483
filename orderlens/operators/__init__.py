"""DataFrame operators, one module per question family.

Every operator takes DataFrames and returns a lazy DataFrame; none collects,
caches or loops on the driver.
"""
