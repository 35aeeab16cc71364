"""Jobs that read stored inputs and write their results: pipeline stages, the mart and refreshes."""
