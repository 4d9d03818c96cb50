"""Search log analytics.

Unless stated otherwise, ``searches`` has the columns log_date, user_id and keyword, and
``dictionary`` has one row per keyword with its genre. Strings are matched exactly, duplicate rows
are counted, and ties are broken by ascending code point order, nulls first.
"""
