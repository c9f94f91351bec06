"""Alert-related reports, implemented as DataFrame transformations.

``invoices`` and ``lines`` arguments are cleaned and typed; ``raw`` arguments are unprocessed input.
Duplicate rows and credits are included unless a report states otherwise.
"""
