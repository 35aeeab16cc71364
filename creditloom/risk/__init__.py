"""Model scores, score evaluation and monitoring, and risk views of the scored loan book."""
