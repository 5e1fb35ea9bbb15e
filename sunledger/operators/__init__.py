"""DataFrame-to-DataFrame transformations.

Operators that scan their input more than once document this. Pass them a materialized table or a checkpoint.
"""
