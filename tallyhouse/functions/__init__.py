"""Column expressions shared by the jobs: text shapes, typed casts and calendar attributes."""
