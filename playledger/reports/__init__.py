"""Market reports. Those that take `facts` accept either the stored star schema or `plans.facts`.

The fact grain is a listing (a title on a platform), so a title on three platforms counts three
times unless a report says otherwise.
"""
