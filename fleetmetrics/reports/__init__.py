"""Business reports, implemented as DataFrame transformations.

Unless documented otherwise, reports follow the marts: they keep duplicate rows, compare strings
exactly, ignore nulls in sums, and count a rental once per matching station or vehicle row.
"""
