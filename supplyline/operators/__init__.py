"""DataFrame-to-DataFrame operators.  Each builds a lazy plan; nothing runs until an action."""
