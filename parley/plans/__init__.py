"""End-to-end jobs: table folders or drop folders in, reports and checks out."""
