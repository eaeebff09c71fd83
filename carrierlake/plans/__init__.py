"""The modelling layers: staging, intermediate models, marts and reports."""
