"""Answer the directors' free-text questions in Portuguese.

Questions are parsed against a fixed vocabulary that maps to a gold table and the shared metrics, so
answers always match the dashboards. Every word must be recognized: a question with an unparsed
word, number or negation is rejected, since a wrong result is worse than none. Every answer states
how the question was interpreted, and only rankings are ever truncated.
"""
