"""Reports over the warehouse tables, in addition to the four marts.

Repeated loads leave duplicate and conflicting rows, so these reports do not assume unique keys.
"""
