"""groupaudit: group-fairness audit and human label-review loop as Spark DataFrame jobs."""
