"""Ready-made jobs: each reads the project tables from a data folder and returns
one result DataFrame.  Jobs that report "as of" an instant take ``now``; the
default is the instant the stored tables were cut at."""

#: reporting instant of the bundled jobs (end of the stored tables' span)
AS_OF = "2025-04-12T00:00:00Z"
