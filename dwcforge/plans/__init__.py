"""Recipes, whole-dataset runs, collection configs, ready-made jobs and reports."""
