"""Jobs: ``job(spark, root) -> DataFrame`` reading the stored tables under ``root``.

Each job pins the session to UTC, reads its tables with declared schemas and
composes operators; nothing is collected to the driver.
"""
