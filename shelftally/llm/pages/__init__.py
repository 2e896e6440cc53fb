"""Main content extraction from web pages using per-host wrapper induction."""
