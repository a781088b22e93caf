"""Query plans over a folder of input tables, one function per question.

Every function takes a SparkSession and the folder holding the input tables
and returns a DataFrame; none of them collects rows to the driver.
"""
