"""Jobs for approximate statistics and predictive models."""
