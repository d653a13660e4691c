"""Labelled pages that teach the page model what content looks like.

The pages are made up for training. ``data-keep`` marks an element whose text is content.
They cover the common layouts: semantic and plain markup, tables, wrapping forms, and
the page parts around an article.
"""

_LONG = "The council met on Tuesday to discuss the new bridge, and most of the members spoke in favour of it. " * 3
_MIDDLE = "Work starts in spring and takes about two years, said the engineer."
_SHORT = "So it began."

_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'
_COMMENTS = ('<h3>3 comments</h3><article class="comment"><p>Great read, thank you for writing this up, I learned a lot today!</p></article>'
             '<div class="comment"><b>Ann</b><p>I do not agree with the second point at all.</p><a href="#r">Reply</a></div>'
             '<ol class="comment-list"><li><p>First!</p></li><li><p>What about the old bridge, will it stay open to cyclists?</p></li></ol>')
_TEXT = (f"<h1>A new bridge</h1><p>{_LONG}</p><p>{_SHORT}</p><h2>Next steps</h2><p>{_MIDDLE}</p><ul><li>Plans</li><li>{_MIDDLE}</li></ul>"
         f"<blockquote><p>{_MIDDLE}</p></blockquote><p><a href='/plan'>The plan</a> is public.</p><p>To.</p><p>{_LONG}</p><pre>a = 1</pre>"
         f"<figure><figcaption>The river in May.</figcaption></figure><table><tr><th>Year</th><td>2020</td></tr></table>")
_SIDE = f'<h3>Related</h3><ul><li><a href="/a">Old bridge closes</a></li><li><a href="/b">Ferry fares rise</a></li></ul><p>{_MIDDLE}</p>'
_FOOT = "<p>© 2020 The Daily River. All rights reserved.</p><ul><li><a href='/terms'>Terms</a></li><li><a href='/privacy'>Privacy</a></li></ul>© river.example"
_NOTICE = "<p>We use cookies to give you the best experience on our site. By going on, you accept this.</p><a href='#'>Accept</a>"
_ADVERT = "Buy two pairs of shoes and get the third for free, only this week. <a href='/shop'>Shop now</a>"
_FORM = "<form><label>Your e-mail address</label><p>Sign up to get our weekly letter with all the news.</p></form>"

PAGES = (
    f"<body><nav>{_MENU}</nav><div class='ad'>{_ADVERT}</div><article data-keep>{_TEXT}</article><footer>{_FOOT}</footer></body>",
    f"<body><header><a href='/'>The Daily River</a><p>News from the valley since 1900</p>{_MENU}</header><main><article data-keep>{_TEXT}</article>"
    f"<section id='comments'>{_COMMENTS}</section></main><aside>{_SIDE}</aside><footer>{_FOOT}</footer></body>",
    f"<body><div id='cookie-notice'>{_NOTICE}</div><div class='menu'>{_MENU}</div><div id='wrapper'><div class='content' data-keep>{_TEXT}</div>"
    f"<div class='sidebar'>{_SIDE}<div class='widget'>{_FORM}</div></div></div><div id='footer'>{_FOOT}</div></body>",
    f"<body><div class='site-header'><div class='logo'>The Daily River</div></div><div class='page'><div class='post-body' data-keep>{_TEXT}</div>"
    f"<div class='share'><a href='#'>Share</a> <a href='#'>Tweet</a></div><div class='comments'>{_COMMENTS}</div></div><div class='footer'>{_FOOT}</div></body>",
    f"<body><table><tr><td class='nav'>{_MENU}</td><td class='text' data-keep>{_TEXT}</td></tr></table><div class='copyright'>{_FOOT}</div></body>",
    f"<body><form><div class='breadcrumb'><a href='/'>Home</a> / <a href='/n'>News</a></div><main data-keep>{_TEXT}</main></form><footer>{_FOOT}</footer></body>",
    f"<body><nav>{_MENU}</nav><div><div><p data-keep>{_LONG}</p><p data-keep>{_MIDDLE}</p><p data-keep>{_LONG}</p><h2 data-keep>Later</h2><p data-keep>{_LONG}</p></div></div>"
    f"<div class='banner'>{_ADVERT}</div><div class='newsletter'>{_FORM}</div><footer>{_FOOT}</footer></body>",
    f"<body><header>{_MENU}</header><article><div data-keep>{_TEXT}</div><aside>{_SIDE}</aside><div class='advert'>{_ADVERT}</div><div class='related'>{_SIDE}</div>"
    f"<footer><p>Filed under <a href='/t'>bridges</a></p></footer>{_FORM}</article><div class='popup'>{_NOTICE}</div><footer>{_FOOT}</footer></body>",
    f"<body><article data-keep><header><h1>A new bridge</h1></header><section><p>{_LONG}</p><p>{_SHORT}</p></section><section><h2>Costs</h2><p>{_MIDDLE}</p></section></article>"
    f"<section class='comments'>{_COMMENTS}</section><div class='sponsored'><p>{_ADVERT}</p></div></body>",
    f"<body><h1 data-keep>A new bridge</h1><p data-keep>{_LONG}</p><p data-keep>{_MIDDLE}</p><p data-keep>{_SHORT}</p></body>",
    f"<div data-keep>{_MIDDLE}</div>", f"<p data-keep>{_MIDDLE}</p><div data-keep>{_SHORT}</div>", f"<div data-keep>{_SHORT}</div><div data-keep>{_LONG}</div>",
    f"<p data-keep>{_MIDDLE}</p>", f"<p data-keep>{_SHORT}</p><p data-keep>{_MIDDLE}</p>", f"<body><p data-keep>{_LONG}</p></body>",
    f"<p data-keep>{_MIDDLE}</p><div data-keep>{_LONG}</div><div><p data-keep>{_LONG}</p></div>",
    f"<body><ul class='pagination'><li><a href='2'>2</a></li></ul><div class='alert'><p>{_MIDDLE}</p></div><div class='subscribe'>{_FORM}</div></body>",
)
