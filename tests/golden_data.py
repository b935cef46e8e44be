"""Hand-written golden lines of the three queues (all made up)."""

FRIENDSHIPS = [
    "2010-02-03T23:59:59.999+0000|1|2",
    "2010-02-04T00:00:00.000+0000|1|3",
    "2010-02-04T10:05:00.000+0000|1|2",
    "2010-02-04T10:06:00.000+0000|2|1",
    "2010-02-04T10:07:00.000+0000|1|2",
    "2010-02-04T11:00:00.000+0000|5|1",
    "2010-02-04T11:01:00.000+0000|5|2",
    "2010-02-04T12:00:00.000+0000|1|2",
    "2010-02-05T10:30:00.000+0000|1|2",
]
POSTS = [
    "2010-02-04T10:00:00.000+0000|100|1|hello, world|Ada",
    "2010-02-04T10:01:00.000+0000|101|2||Bo",
    '2010-02-04T10:02:00.000+0000|102|3|"open quote|Cy',
]
COMMENTS = [
    "2010-02-04T10:10:00.000+0000|200|2|nice|Bo||100",
    "2010-02-04T10:11:00.000+0000|201|3|agreed|Cy||100",
    "2010-02-04T10:12:00.000+0000|202|1|thanks|Ada|200|",
    "2010-02-04T10:13:00.000+0000|203|4|first|Di||101",
    "2010-02-04T10:14:00.000+0000|204|4|second|Di||101",
    "2010-02-04T10:15:00.000+0000|205|1|perché|Ada||102",
    "2010-02-04T11:00:00.000+0000|206|2|later|Bo||101",
]
