"""Named jobs over the observation tables.

Each job takes a SparkSession and the folder holding the tables, and returns a
DataFrame.  Jobs that persist a table also take an output folder.
"""
