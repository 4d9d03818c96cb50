"""Analytics implemented as DataFrame transformations.

``common``    skew-safe building blocks: ranking, lookups, as-of and edit-distance joins, components
``viewing``   viewing activity by contract
``search``    search activity by user, and search genres
``customers`` combined analytics across both logs
"""
