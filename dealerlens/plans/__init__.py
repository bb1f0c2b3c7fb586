"""The reports and analyses, one function per report."""
