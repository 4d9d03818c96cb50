"""Analytics operators for the viewing log.

Unless stated otherwise, ``viewing`` has the columns log_date, contract, app_name and
total_duration. Strings are compared exactly and rows are not deduplicated.
"""
