"""Job plans, one module per business area.

Each function takes DataFrames (raw tables or frames derived from them) and
returns a DataFrame; nothing is collected to the driver.
"""
