"""Star schema analytics beyond the four daily reports.

Functions take their input tables as arguments: `fact` is the fact table, `visits` is either the fact table
or the cheaper `StarSchema.visits`, and `restaurants` is the restaurant dimension. Results are not rounded,
and ties are broken by key in ascending code point order.
"""
