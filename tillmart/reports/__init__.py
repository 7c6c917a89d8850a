"""Build and publish the sales, customer and employee reports.

Every sheet is computed from a ``StarSchema``. Sheet and column names are the ones report users
already know; names that refer to customers or transactions actually count receipt lines.
"""
